WITH listed AS (
    SELECT *, product_id = min(product_id) OVER (PARTITION BY sku) AS takes_deliveries
    FROM (SELECT * FROM products UNION ALL SELECT * REPLACE (0 AS stock) FROM (${first_deliveries}))
),
delivered AS (SELECT sku, sum(stock) AS units FROM (${accepted_deliveries}) GROUP BY sku)
SELECT product_id, category_id, name, price, (stock + coalesce(units, 0))::BIGINT AS stock, l.sku,
       if(units IS NULL, created_at, TIMESTAMP '2025-01-01') AS created_at
FROM listed l LEFT JOIN delivered d ON l.sku = d.sku AND takes_deliveries
