SELECT payment_id, order_id, (epoch_us(paid_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds,
       (amount = total) IS TRUE AS amount_matches
FROM payments JOIN shop_orders USING (order_id)
WHERE paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 168 HOURS
