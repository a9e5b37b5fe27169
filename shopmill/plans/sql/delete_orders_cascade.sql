WITH decided AS (
    SELECT DISTINCT order_id, CASE
        WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown'
        WHEN order_id IN (SELECT order_id FROM payments) THEN 'blocked'
        ELSE 'deleted'
    END AS outcome
    FROM removal_requests
    WHERE kind = 'delete_order' AND order_id IS NOT NULL
)
SELECT j.order_id, outcome, count(line_id) AS lines_deleted, coalesce(sum(subtotal), 0) AS subtotal_deleted
FROM decided j LEFT JOIN order_lines l ON l.order_id = j.order_id AND outcome = 'deleted'
GROUP BY ALL
