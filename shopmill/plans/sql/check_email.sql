SELECT *
FROM (
    SELECT 'users' AS table_name, user_id AS row_key, email FROM users
    UNION ALL SELECT 'signups', signup_id, email FROM signups
)
WHERE NOT regexp_full_match(email, ${email_pattern})
