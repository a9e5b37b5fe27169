SELECT 'users' AS table_name, count(*) AS row_count, min(user_id) AS min_key, max(user_id) AS max_key
FROM users
UNION ALL SELECT 'categories', count(*), min(category_id), max(category_id) FROM categories
UNION ALL SELECT 'products', count(*), min(product_id), max(product_id) FROM products
UNION ALL SELECT 'shop_orders', count(*), min(order_id), max(order_id) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), min(line_id), max(line_id) FROM order_lines
UNION ALL SELECT 'payments', count(*), min(payment_id), max(payment_id) FROM payments
