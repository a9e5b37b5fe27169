SELECT *,
       total IS DISTINCT FROM lines_total AS total_differs,
       paid IS NOT NULL AND total IS DISTINCT FROM paid AS amount_differs,
       (paid IS NULL AND status IN ('PAID', 'SHIPPED', 'DELIVERED')) IS TRUE AS payment_missing,
       (paid IS NOT NULL AND status IN ('PENDING', 'CANCELLED')) IS TRUE AS payment_unexpected
FROM (
    SELECT order_id, status, total,
           (SELECT coalesce(sum(subtotal), 0) FROM order_lines l WHERE l.order_id = o.order_id) AS lines_total,
           (SELECT sum(amount) FROM payments p WHERE p.order_id = o.order_id) AS paid
    FROM shop_orders o
)
WHERE total_differs OR amount_differs OR payment_missing OR payment_unexpected
