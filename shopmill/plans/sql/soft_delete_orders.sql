SELECT * REPLACE (
    if(order_id IN (SELECT order_id FROM removal_requests WHERE kind = 'cancel_order'),
       'CANCELLED', status) AS status
)
FROM shop_orders
