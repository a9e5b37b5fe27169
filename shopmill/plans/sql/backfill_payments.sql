SELECT (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY order_id)
           AS payment_id,
       order_id, TIMESTAMP '2025-01-01' AS paid_at, 'PAYPAL' AS method, total AS amount,
       NULL::VARCHAR AS external_ref
FROM shop_orders ANTI JOIN payments USING (order_id)
WHERE total > 0
