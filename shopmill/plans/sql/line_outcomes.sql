-- The outcome of each line in `fields`, given the outcomes of the lines in `earlier`.
WITH screened AS (
    SELECT f.line_id, f.table_name, f.row_no, any_value(fitted) FILTER (is_unique) AS unique_value, CASE
        WHEN count(rule) > 0 THEN 'bad_row'
        WHEN bool_or(parent IS NOT NULL AND fitted IS NOT NULL AND e.row_no IS NULL) THEN 'orphan'
    END AS outcome
    FROM fields f
    LEFT JOIN earlier e ON e.outcome = 'loaded' AND e.table_name = parent AND e.row_no::VARCHAR = fitted
    GROUP BY f.line_id, f.table_name, f.row_no
),
keyed AS (
    SELECT * REPLACE (coalesce(outcome, CASE
        WHEN line_id > min(line_id) OVER (PARTITION BY table_name, outcome, row_no) THEN 'duplicate_key'
    END) AS outcome)
    FROM screened
)
SELECT line_id, table_name, row_no, coalesce(k.outcome, CASE
    WHEN unique_value IS NOT NULL
         AND line_id > min(line_id) OVER (PARTITION BY table_name, k.outcome, unique_value)
        THEN 'duplicate_value'
    ELSE 'loaded'
END) AS outcome
FROM keyed k
