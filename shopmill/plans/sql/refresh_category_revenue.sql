SELECT category_id, sum(subtotal) AS revenue_before,
       sum(if(status = 'CANCELLED', subtotal, 0)) AS revenue_removed,
       sum(if(status = 'CANCELLED', 0, subtotal)) AS revenue_after,
       count(*) FILTER (status IS DISTINCT FROM 'CANCELLED') AS lines_after
FROM order_lines
JOIN products USING (product_id)
JOIN categories USING (category_id)
LEFT JOIN (${cancel_stale_orders}) USING (order_id)
GROUP BY category_id
