-- The products that the first accepted delivery of each new sku would add.
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY feed_id)
           AS product_id,
       category_id, name, price, stock, sku, TIMESTAMP '2025-01-01' AS created_at
FROM (SELECT DISTINCT ON (sku) * FROM (${accepted_deliveries}) ORDER BY feed_id)
ANTI JOIN products USING (sku)
