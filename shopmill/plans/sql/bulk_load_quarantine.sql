-- References are three tables deep, and each pass gets one more level right.
WITH fields AS MATERIALIZED (${load_fields}),
first_pass AS (
    WITH earlier AS (SELECT table_name, row_no, '' AS outcome FROM fields LIMIT 0) FROM (${line_outcomes})
),
second_pass AS (WITH earlier AS (FROM first_pass) FROM (${line_outcomes})),
third_pass AS (WITH earlier AS (FROM second_pass) FROM (${line_outcomes}))
SELECT line_id, table_name, outcome FROM third_pass
