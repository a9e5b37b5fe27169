-- Takes the batches one after another, carrying along the shared emails that have been loaded.
WITH RECURSIVE
batches AS MATERIALIZED (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn, count(*) AS row_count,
           list(email) FILTER (holders > 1) AS shared_emails, CASE
               WHEN NOT bool_and(sound) THEN 'bad_row'
               WHEN count(DISTINCT email) < count(*) OR bool_or(stored) THEN 'duplicate'
           END AS refusal
    FROM (
        SELECT *, count(*) OVER (PARTITION BY email) AS holders, email IN (SELECT email FROM users) AS stored
        FROM (${fitted_signups})
    )
    GROUP BY batch_id
),
walk(turn, outcome, taken) AS (
    SELECT 0::BIGINT, '', []::VARCHAR[]
    UNION ALL
    SELECT b.turn, coalesce(refusal, if(list_has_any(taken, shared_emails), 'clash', 'loaded')) AS verdict,
           if(verdict = 'loaded', list_concat(taken, shared_emails), taken)
    FROM walk w JOIN batches b ON b.turn = w.turn + 1
)
SELECT batch_id, row_count, outcome, CASE WHEN outcome = 'loaded' THEN
    (SELECT coalesce(max(user_id), 0) FROM users) + 1
    + sum(row_count) OVER (PARTITION BY outcome ORDER BY batch_id) - row_count
END::BIGINT AS first_user_id
FROM batches JOIN walk USING (turn)
