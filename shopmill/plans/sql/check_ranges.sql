SELECT table_name, row_key, column_name, bad_value::DECIMAL(14, 3) AS bad_value
FROM (
    SELECT 'products', product_id, 'price', price FROM products WHERE price <= 0
    UNION SELECT 'products', product_id, 'stock', stock FROM products WHERE stock < 0
    UNION SELECT 'order_lines', line_id, 'quantity', quantity FROM order_lines WHERE quantity <= 0
    UNION SELECT 'product_feed', feed_id, 'price', price FROM product_feed WHERE round(price, 2) <= 0
    UNION SELECT 'product_feed', feed_id, 'stock', stock FROM product_feed WHERE stock < 0
    UNION SELECT 'stock_edits', edit_id, 'new_stock', new_stock FROM stock_edits WHERE new_stock < 0
) breaches(table_name, row_key, column_name, bad_value)
