SELECT ['month_category', 'month', 'category', 'all'][grouping(order_month, category) + 1] AS group_level,
       order_month, category, sum(subtotal) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT order_id, subtotal, quantity, date_trunc('month', ordered_at)::DATE AS order_month,
           c.name AS category
    FROM order_lines JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id) LEFT JOIN categories c USING (category_id)
    WHERE status IS DISTINCT FROM 'CANCELLED'
)
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
