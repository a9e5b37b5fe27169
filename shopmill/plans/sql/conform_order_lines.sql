SELECT line_id, row_no, fitted['order_id']::BIGINT AS order_id,
       fitted['product_id']::BIGINT AS product_id, fitted['quantity']::INT AS quantity,
       fitted['unit_price']::DECIMAL(10, 2) AS unit_price,
       (quantity * unit_price)::DECIMAL(12, 2) AS subtotal
FROM (${load_rows})
WHERE table_name = 'order_lines' AND sound
