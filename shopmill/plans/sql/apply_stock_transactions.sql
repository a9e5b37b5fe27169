WITH edits AS (${decided_edits}),
winners AS (
    SELECT DISTINCT ON (product_id) * FROM edits WHERE NOT undone ORDER BY txn_id DESC, edit_id DESC
)
SELECT p.product_id, p.stock AS old_stock, coalesce(new_stock, p.stock) AS stock, txn_id AS last_txn_id,
       (SELECT count(*) FROM edits e WHERE e.product_id = p.product_id AND e.undone) AS undone_edits
FROM products p LEFT JOIN winners USING (product_id)
