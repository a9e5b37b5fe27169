WITH fields AS (${load_fields}),
decided AS (
    SELECT line_id, table_name, column_name, CASE
        WHEN f.rule IS NOT NULL OR fitted IS NULL THEN f.rule
        WHEN parent IS NOT NULL AND NOT EXISTS (
            FROM bulk_lines b WHERE b.table_name = f.parent AND b.row_no::VARCHAR = f.fitted
        ) THEN 'reference'
        WHEN is_unique AND count(*) OVER (PARTITION BY table_name, column_name, fitted) > 1 THEN 'unique'
    END AS rule
    FROM fields f
)
SELECT * FROM decided WHERE rule IS NOT NULL
UNION ALL
SELECT line_id, table_name, 'row_no', 'unique'
FROM (SELECT DISTINCT line_id, table_name, row_no FROM fields WHERE column_name <> '*')
QUALIFY count(*) OVER (PARTITION BY table_name, row_no) > 1
