WITH favourites AS (
    SELECT DISTINCT ON (user_id) user_id, category_id
    FROM order_lines JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE status IN ('PAID', 'DELIVERED') AND category_id IS NOT NULL
    GROUP BY user_id, category_id
    ORDER BY sum(subtotal) DESC, category_id
)
SELECT user_id, count(order_id) AS order_count, max(ordered_at) AS last_ordered_at,
       coalesce(sum(spent), 0) AS spend, (sum(spent) > 500 * count(spent)) IS TRUE AS is_vip,
       any_value(category_id) AS favourite_category_id
FROM users
LEFT JOIN (SELECT *, if(status IN ('PAID', 'DELIVERED'), total, NULL) AS spent FROM shop_orders) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id
