SELECT table_name, row_key, concat_ws(chr(9), row_key, array_to_string(
    [coalesce(regexp_replace(replace(f, '\', ''), '[\t\n\r]', ' ', 'g'), '\N') FOR f IN fields], chr(9)
)) AS line_text
FROM (
    SELECT 'users', user_id, [name, email, password_hash, strftime(registered_at, '%Y-%m-%d %H:%M:%S.%f'),
                              is_active::VARCHAR, country]
    FROM users
    UNION ALL SELECT 'categories', category_id, [name, description] FROM categories
    UNION ALL
    SELECT 'products', product_id, [category_id::VARCHAR, name, price::VARCHAR, stock::VARCHAR, sku]
    FROM products
    UNION ALL
    SELECT 'shop_orders', order_id,
           [user_id::VARCHAR, strftime(ordered_at, '%Y-%m-%d %H:%M:%S.%f'), status, total::VARCHAR]
    FROM shop_orders
    UNION ALL
    SELECT 'order_lines', line_id,
           [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR]
    FROM order_lines
    UNION ALL SELECT 'payments', payment_id, [order_id::VARCHAR, method, amount::VARCHAR] FROM payments
) exported(table_name, row_key, fields)
