SELECT user_id, TIMESTAMP '2025-01-01' AS reported_at, row_number() OVER (ORDER BY user_id) AS log_id
FROM users
WHERE NOT is_active
