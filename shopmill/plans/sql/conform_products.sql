SELECT line_id, row_no AS product_id, fitted['category_id']::BIGINT AS category_id,
       fitted['name'] AS name, fitted['price']::DECIMAL(10, 2) AS price, fitted['stock']::INT AS stock,
       fitted['sku'] AS sku, TIMESTAMP '2025-01-01' AS created_at
FROM (${load_rows})
WHERE table_name = 'products' AND sound
