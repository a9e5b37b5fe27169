SELECT 'products' AS table_name, product_id AS row_key, 'category_id' AS column_name,
       category_id AS missing_key
FROM products ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL
UNION SELECT 'product_feed', feed_id, 'category_id', category_id
FROM product_feed ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL
UNION SELECT 'shop_orders', order_id, 'user_id', user_id
FROM shop_orders ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION SELECT 'purchase_requests', request_id, 'user_id', user_id
FROM purchase_requests ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION SELECT 'order_lines', line_id, 'order_id', order_id
FROM order_lines ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION SELECT 'payments', payment_id, 'order_id', order_id
FROM payments ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION SELECT 'order_lines', line_id, 'product_id', product_id
FROM order_lines ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION SELECT 'purchase_requests', request_id, 'product_id', product_id
FROM purchase_requests ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION SELECT 'stock_edits', edit_id, 'product_id', product_id
FROM stock_edits ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
