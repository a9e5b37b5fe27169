WITH accounts AS (
    SELECT user_id,
           min(user_id) OVER (PARTITION BY translate(
               email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS kept_user_id,
           (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id) AS orders_before
    FROM users u
)
SELECT *, if(user_id = kept_user_id, sum(orders_before) OVER (PARTITION BY kept_user_id), 0)::BIGINT
          AS orders_after
FROM accounts
