SELECT *, count(*) OVER (PARTITION BY column_name, shared_value) AS occurrences
FROM (
    SELECT 'users', user_id, 'email', email FROM users
    UNION SELECT 'signups', signup_id, 'email', email FROM signups
    UNION SELECT 'products', product_id, 'sku', sku FROM products
    UNION SELECT 'product_feed', feed_id, 'sku', sku FROM product_feed
    UNION SELECT 'payments', payment_id, 'order_id', order_id::VARCHAR FROM payments
) pools(table_name, row_key, column_name, shared_value)
WHERE shared_value IS NOT NULL
QUALIFY occurrences > 1
