WITH lines AS MATERIALIZED (
    SELECT line_id, table_name, row_no, fitted, outcome = 'loaded' AS sound,
           fitted[CASE table_name WHEN 'users' THEN 'email' WHEN 'categories' THEN 'name' ELSE 'sku' END] AS value
    FROM (${load_rows}) JOIN (${bulk_load_quarantine}) USING (line_id, table_name)
), stored(table_name, stored_key, value) AS (
    SELECT 'users', user_id, email FROM users
    UNION ALL SELECT 'categories', category_id, name FROM categories
    UNION ALL SELECT 'products', product_id, sku FROM products
    UNION ALL SELECT 'shop_orders', order_id, NULL FROM shop_orders
    UNION ALL SELECT 'order_lines', line_id, NULL FROM order_lines
    UNION ALL SELECT 'payments', payment_id, NULL FROM payments
), judged AS (
    SELECT *, CASE WHEN NOT sound THEN 'rejected' WHEN known_key IS NULL THEN 'added' ELSE 'known' END AS outcome
    FROM lines
    LEFT JOIN (SELECT table_name, value, min(stored_key) AS known_key FROM stored GROUP BY ALL) USING (table_name, value)
    LEFT JOIN (SELECT table_name, max(stored_key) AS last_key FROM stored GROUP BY ALL) USING (table_name)
), keyed AS MATERIALIZED (
    SELECT *, CASE outcome
        WHEN 'known' THEN known_key
        WHEN 'added' THEN coalesce(last_key, 0) + row_number() OVER (PARTITION BY table_name, outcome ORDER BY line_id)
    END AS row_key
    FROM judged
), parents AS (
    SELECT table_name AS parent, row_no::VARCHAR AS number, row_key::VARCHAR AS new_key FROM keyed WHERE sound
), rendered AS (
    SELECT *, CASE table_name
        WHEN 'users' THEN [
            fitted['name'], fitted['email'], fitted['password_hash'],
            strftime(fitted['registered_at']::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'),
            fitted['is_active']::BOOLEAN::VARCHAR, fitted['country']]
        WHEN 'categories' THEN [fitted['name'], fitted['description'], 'true']
        WHEN 'products' THEN [
            c.new_key, fitted['name'], fitted['price'], fitted['stock'], fitted['sku'], '2025-01-01 00:00:00.000000']
        WHEN 'shop_orders' THEN [
            u.new_key, strftime(fitted['ordered_at']::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'),
            fitted['status'], fitted['total']]
        WHEN 'order_lines' THEN [
            o.new_key, p.new_key, fitted['quantity'], fitted['unit_price'],
            (fitted['quantity']::INT * fitted['unit_price']::DECIMAL(20, 2))::VARCHAR]
        WHEN 'payments' THEN [o.new_key, '2025-01-01 00:00:00.000000', fitted['method'], fitted['amount'], NULL]
    END AS fields
    FROM keyed
    LEFT JOIN parents u ON u.parent = 'users' AND u.number = fitted['user_id']
    LEFT JOIN parents c ON c.parent = 'categories' AND c.number = fitted['category_id']
    LEFT JOIN parents p ON p.parent = 'products' AND p.number = fitted['product_id']
    LEFT JOIN parents o ON o.parent = 'shop_orders' AND o.number = fitted['order_id']
    WHERE outcome = 'added'
)
SELECT line_id, table_name, outcome, row_key, concat_ws(chr(9), row_key, array_to_string(
    [coalesce(regexp_replace(replace(f, '\', ''), '[\t\n\r]', ' ', 'g'), '\N') FOR f IN fields], chr(9)
)) AS stored_text
FROM rendered
UNION ALL
SELECT line_id, table_name, outcome, row_key, NULL FROM keyed WHERE outcome <> 'added'
