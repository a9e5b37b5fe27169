SELECT product_id, stock AS opening_stock, least(count(*), greatest(stock, 0)) AS accepted,
       count(*) - accepted AS refused, (stock - accepted)::INT AS stock_left
FROM (SELECT DISTINCT * FROM purchase_requests) JOIN users USING (user_id) JOIN products USING (product_id)
GROUP BY product_id, stock
