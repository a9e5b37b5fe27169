WITH lines AS (SELECT line_id, table_name, string_split(raw_text, chr(9)) AS parts FROM bulk_lines)
SELECT *
FROM (
    SELECT 'shop_orders', order_id, 'status', status FROM shop_orders
    UNION ALL SELECT 'payments', payment_id, 'method', method FROM payments
    UNION ALL SELECT 'bulk_lines', line_id, 'status', nullif(parts[3], '\N')
              FROM lines WHERE table_name = 'shop_orders' AND len(parts) = 4
    UNION ALL SELECT 'bulk_lines', line_id, 'method', nullif(parts[2], '\N')
              FROM lines WHERE table_name = 'payments' AND len(parts) = 3
) given(table_name, row_key, column_name, bad_value)
WHERE CASE column_name
    WHEN 'status' THEN bad_value NOT IN ('PENDING', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    ELSE bad_value NOT IN ('CARD', 'PAYPAL', 'TRANSFER')
END
