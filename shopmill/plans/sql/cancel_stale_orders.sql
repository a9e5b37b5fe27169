SELECT * REPLACE (
    if(status = 'PENDING' AND ordered_at < TIMESTAMP '2024-01-01', 'CANCELLED', status) AS status
)
FROM shop_orders
