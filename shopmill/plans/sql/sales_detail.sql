SELECT l.line_id, l.order_id, u.name AS customer, p.name AS product, c.name AS category, l.subtotal
FROM order_lines l
JOIN shop_orders o USING (order_id)
JOIN users u USING (user_id)
JOIN products p USING (product_id)
JOIN categories c USING (category_id)
WHERE o.status = 'DELIVERED'
