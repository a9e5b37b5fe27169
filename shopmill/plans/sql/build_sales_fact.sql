SELECT line_id, l.order_id, l.product_id, subtotal, date_trunc('month', ordered_at)::DATE AS order_month,
       status, country, c.name AS category, CASE
           WHEN o.order_id IS NULL THEN 'order'
           WHEN u.user_id IS NULL THEN 'user'
           WHEN p.product_id IS NULL THEN 'product'
           WHEN c.category_id IS NULL THEN 'category'
       END AS broken_link
FROM order_lines l
LEFT JOIN shop_orders o USING (order_id)
LEFT JOIN users u USING (user_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN categories c USING (category_id)
