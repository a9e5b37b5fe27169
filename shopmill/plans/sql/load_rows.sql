-- One row per load line, with its fields by name and the rules they break.
SELECT line_id, table_name, chunk_id, row_no,
       map_from_entries(list((column_name, given))) AS given,
       map_from_entries(list((column_name, fitted))) AS fitted,
       count(rule) = 0 AS sound,
       count(*) FILTER (rule IN ('format', 'type')) = 0 AS parsed
FROM (${load_fields})
GROUP BY line_id, table_name, chunk_id, row_no
