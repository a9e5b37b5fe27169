WITH decided AS (
    SELECT *, CASE
        WHEN NOT sound THEN 'invalid'
        WHEN email IN (SELECT email FROM users)
             OR signup_id > min(signup_id) OVER (PARTITION BY sound, email) THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
    FROM (${fitted_signups})
)
SELECT * FROM (SELECT signup_id, outcome FROM decided) LEFT JOIN (
    SELECT signup_id,
           (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY signup_id) AS user_id,
           name, email, country, TIMESTAMP '2025-01-01' AS registered_at, true AS is_active
    FROM decided
    WHERE outcome = 'inserted'
) USING (signup_id)
