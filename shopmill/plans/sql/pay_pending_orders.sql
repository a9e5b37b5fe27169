WITH pending AS (
    SELECT order_id, total, if(order_id IN (SELECT order_id FROM payments), 'conflict', 'paid') AS outcome
    FROM shop_orders
    WHERE status = 'PENDING' AND total > 0
)
SELECT * FROM (SELECT order_id, outcome FROM pending) LEFT JOIN (
    SELECT order_id,
           (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY order_id)
               AS payment_id,
           TIMESTAMP '2025-01-01' AS paid_at, 'CARD' AS method, total AS amount,
           'TXN-' || sha256('0:payment 2025-01-01 00:00:00:' || order_id)[:32] AS external_ref
    FROM pending
    WHERE outcome = 'paid'
) USING (order_id)
