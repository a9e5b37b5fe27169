WITH members AS (
    SELECT user_id, date_trunc('month', registered_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, ordered_at)::INT AS months_since,
       count(DISTINCT user_id) AS buyers, cohort_size, buyers / cohort_size AS retention
FROM members JOIN shop_orders USING (user_id)
WHERE status IS DISTINCT FROM 'CANCELLED' AND ordered_at >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
