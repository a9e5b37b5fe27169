SELECT order_id, o.total AS old_total, coalesce(sum(subtotal), 0)::DECIMAL(12, 2) AS total
FROM shop_orders o LEFT JOIN order_lines USING (order_id)
GROUP BY order_id, o.total
