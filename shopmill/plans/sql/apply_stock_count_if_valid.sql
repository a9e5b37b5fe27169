SELECT 'products' AS table_name, product_id AS row_key, 'stock' AS column_name,
       if(new_stock IS NULL, 'required', 'range') AS rule
FROM (SELECT DISTINCT ON (product_id) * FROM stock_edits ORDER BY edit_id DESC)
JOIN products USING (product_id)
WHERE new_stock IS NULL OR (new_stock < 0 AND stock >= 0)
