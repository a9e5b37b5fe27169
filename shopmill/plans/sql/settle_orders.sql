WITH totals AS (${recompute_order_totals}),
added AS (WITH shop_orders AS (FROM totals) FROM (${backfill_payments}))
SELECT order_id, old_total, total, payment_id, method, amount FROM totals LEFT JOIN added USING (order_id)
