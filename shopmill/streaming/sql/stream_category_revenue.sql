SELECT c.name AS category, count(*) AS line_count, sum(subtotal) AS revenue, revenue > 5000 AS above_threshold
FROM order_lines JOIN products USING (product_id) JOIN categories c USING (category_id)
GROUP BY c.name
