SELECT sku, count(product_id) = 0 AS is_new, sum(stock)::BIGINT AS stock, count(feed_id) AS deliveries
FROM (SELECT * FROM products UNION ALL BY NAME SELECT * FROM (${accepted_deliveries}))
GROUP BY sku
