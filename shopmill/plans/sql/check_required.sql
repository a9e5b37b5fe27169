SELECT 'signups' AS table_name, signup_id AS row_key, 'name' AS column_name
FROM signups WHERE name IS NULL
UNION SELECT 'signups', signup_id, 'email' FROM signups WHERE email IS NULL
UNION SELECT 'signups', signup_id, 'password_hash' FROM signups WHERE password_hash IS NULL
UNION SELECT 'product_feed', feed_id, 'sku' FROM product_feed WHERE sku IS NULL
UNION SELECT 'product_feed', feed_id, 'name' FROM product_feed WHERE name IS NULL
UNION SELECT 'product_feed', feed_id, 'price' FROM product_feed WHERE price IS NULL
UNION SELECT 'product_feed', feed_id, 'stock' FROM product_feed WHERE stock IS NULL
UNION SELECT 'stock_edits', edit_id, 'new_stock' FROM stock_edits WHERE new_stock IS NULL
