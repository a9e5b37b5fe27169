WITH counts AS (
    SELECT product_id, edited_at AS valid_from, arg_max(new_stock, edit_id) AS stock
    FROM (${decided_edits})
    WHERE NOT undone AND edited_at IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM counts QUALIFY stock IS DISTINCT FROM lag(stock) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, stock
FROM changes
