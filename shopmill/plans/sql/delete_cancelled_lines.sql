SELECT * FROM order_lines ANTI JOIN (FROM shop_orders WHERE status = 'CANCELLED') USING (order_id)
