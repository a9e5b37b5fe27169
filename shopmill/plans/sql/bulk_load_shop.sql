-- Takes the chunks one after another, carrying along the list of those that have loaded.
WITH RECURSIVE
chunks AS MATERIALIZED (
    SELECT table_name, chunk_id, count(*) AS line_count,
           row_number() OVER (ORDER BY any_value(level), table_name, chunk_id) AS turn
    FROM bulk_lines
    JOIN (VALUES ('users', 1), ('categories', 1), ('products', 2), ('shop_orders', 2),
                 ('order_lines', 3), ('payments', 3)) levels(table_name, level) USING (table_name)
    GROUP BY table_name, chunk_id
),
fields AS MATERIALIZED (FROM (${load_fields}) JOIN chunks USING (table_name, chunk_id)),
claims AS MATERIALIZED (
    SELECT DISTINCT turn, line_id, table_name AS pool, row_no::VARCHAR AS claim FROM fields
    UNION ALL
    SELECT turn, line_id, table_name || '.' || column_name, fitted FROM fields WHERE is_unique
),
rivals AS (
    SELECT a.turn, list(DISTINCT b.turn) AS rivals
    FROM claims a JOIN claims b ON a.pool = b.pool AND a.claim = b.claim AND a.line_id <> b.line_id
    GROUP BY a.turn
),
needs AS (
    SELECT turn, list(DISTINCT suppliers) AS needs
    FROM (
        SELECT f.turn, list(DISTINCT coalesce(c.turn, -1)) AS suppliers
        FROM fields f LEFT JOIN claims c ON c.pool = f.parent AND c.claim = f.fitted
        WHERE f.parent IS NOT NULL AND f.fitted IS NOT NULL
        GROUP BY f.turn, f.parent, f.fitted
    )
    GROUP BY turn
),
queue AS MATERIALIZED (
    FROM (SELECT turn, count(rule) > 0 AS bad_row FROM fields GROUP BY turn)
    LEFT JOIN rivals USING (turn) LEFT JOIN needs USING (turn)
),
walk(turn, outcome, loaded) AS (
    SELECT 0::BIGINT, '', []::BIGINT[]
    UNION ALL
    SELECT turn, outcome, if(outcome = 'loaded', list_append(loaded, turn), loaded)
    FROM (
        SELECT q.turn, loaded, CASE
            WHEN bad_row THEN 'bad_row'
            WHEN list_bool_or([NOT list_has_any(loaded, s) FOR s IN needs]) THEN 'orphan'
            WHEN list_has_any(list_append(loaded, q.turn), rivals) THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
        FROM walk w JOIN queue q ON q.turn = w.turn + 1
    )
)
SELECT table_name, chunk_id, line_count, outcome FROM chunks JOIN walk USING (turn)
