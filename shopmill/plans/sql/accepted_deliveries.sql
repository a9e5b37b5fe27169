-- The fitted feed rows that keep the row rules of products and name no unknown category.
SELECT DISTINCT feed_id, category_id, f.name[:150] AS name,
       try_cast(round(f.price, 2) AS DECIMAL(10, 2)) AS price, stock, f.sku[:20] AS sku
FROM product_feed f
WHERE length(rtrim(f.sku, ' ')) <= 20 AND length(rtrim(f.name, ' ')) <= 150
  AND round(f.price, 2) > 0 AND round(f.price, 2) < 100000000 AND stock >= 0
  AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
