SELECT order_id, row_number() OVER (ORDER BY ordered_at NULLS LAST, order_id) AS new_id FROM shop_orders
