-- All pairs of products that share three or more orders, by brute force.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       (SELECT count(DISTINCT order_id) FROM items) AS all_orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING shared_orders >= 3
