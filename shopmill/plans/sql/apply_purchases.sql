WITH queued AS (
    SELECT r.*, stock, u.user_id IS NOT NULL AS known_user,
           row_number() OVER (PARTITION BY product_id, known_user ORDER BY requested_at NULLS LAST, request_id)
               AS turn
    FROM (SELECT DISTINCT * FROM purchase_requests) r
    LEFT JOIN users u USING (user_id) LEFT JOIN products USING (product_id)
),
decided AS (
    SELECT *, CASE
        WHEN NOT known_user THEN 'unknown_user'
        WHEN stock IS NULL THEN 'unknown_product'
        WHEN turn > stock THEN 'out_of_stock'
        ELSE 'accepted'
    END AS outcome
    FROM queued
)
SELECT request_id, total, outcome,
       CASE WHEN outcome = 'accepted' THEN (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + row_number() OVER (PARTITION BY outcome ORDER BY requested_at NULLS LAST, request_id)
       END AS order_id,
       if(outcome = 'accepted', stock - turn, NULL)::INT AS stock_after
FROM decided
