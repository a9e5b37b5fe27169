-- The edits of known products, and whether their transaction is undone.
SELECT *, bool_or(new_stock IS NULL OR new_stock < 0) OVER (PARTITION BY txn_id) AS undone
FROM stock_edits SEMI JOIN products USING (product_id)
