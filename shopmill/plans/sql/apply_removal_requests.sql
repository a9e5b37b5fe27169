WITH asked AS (
    SELECT DISTINCT kind, CASE kind
        WHEN 'cancel_order' THEN order_id WHEN 'delete_order' THEN order_id WHEN 'delete_user' THEN user_id
        WHEN 'delete_product' THEN product_id WHEN 'delete_category' THEN category_id
    END AS target_id
    FROM removal_requests
    WHERE target_id IS NOT NULL
), for_orders AS (
    SELECT *, target_id IN (SELECT order_id FROM shop_orders) AS stored,
           (SELECT count(*) FROM payments WHERE order_id = target_id AND kind = 'delete_order') AS blocking,
           (SELECT count(*) FROM order_lines WHERE order_id = target_id) AS along
    FROM asked WHERE kind IN ('cancel_order', 'delete_order')
), gone_orders AS (
    SELECT target_id AS order_id FROM for_orders WHERE kind = 'delete_order' AND stored AND blocking = 0
), for_users AS (
    SELECT *, target_id IN (SELECT user_id FROM users),
           (SELECT count(*) FROM shop_orders ANTI JOIN gone_orders USING (order_id) WHERE user_id = target_id), 0
    FROM asked WHERE kind = 'delete_user'
), for_products AS (
    SELECT *, target_id IN (SELECT product_id FROM products) AS stored,
           (SELECT count(*) FROM order_lines ANTI JOIN gone_orders USING (order_id)
            WHERE product_id = target_id) AS blocking, 0
    FROM asked WHERE kind = 'delete_product'
), gone_products AS (
    SELECT target_id AS product_id FROM for_products WHERE stored AND blocking = 0
), for_categories AS (
    SELECT *, target_id IN (SELECT category_id FROM categories),
           (SELECT count(*) FROM products ANTI JOIN gone_products USING (product_id)
            WHERE category_id = target_id), 0
    FROM asked WHERE kind = 'delete_category'
)
SELECT kind, target_id,
       CASE WHEN NOT stored THEN 'unknown' WHEN kind = 'cancel_order' THEN 'cancelled'
            WHEN blocking > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       if(outcome = 'blocked', blocking, 0) AS blocking_rows,
       if(outcome = 'deleted', along + 1, 0) AS rows_deleted
FROM (FROM for_orders UNION ALL FROM for_users UNION ALL FROM for_products UNION ALL FROM for_categories)
