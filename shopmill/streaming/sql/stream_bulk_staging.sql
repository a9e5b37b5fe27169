SELECT b.table_name, b.chunk_id, count(*) FILTER (sound) AS staged, count(*) - staged AS quarantined
FROM bulk_lines b LEFT JOIN (${load_rows}) USING (line_id)
GROUP BY b.table_name, b.chunk_id
