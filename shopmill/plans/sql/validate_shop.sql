WITH texts(table_name, row_key, column_name, given, most) AS (
    SELECT 'users', user_id, unnest(['name', 'email', 'password_hash', 'country']),
           unnest([name, email, password_hash, country]), unnest([100, 100, 255, 50])
    FROM users
    UNION ALL SELECT 'categories', category_id, 'name', name, 50 FROM categories
    UNION ALL
    SELECT 'products', product_id, unnest(['name', 'sku']), unnest([name, sku]), unnest([150, 20])
    FROM products
    UNION ALL SELECT 'shop_orders', order_id, 'status', status, 20 FROM shop_orders
    UNION ALL
    SELECT 'payments', payment_id, unnest(['order_id', 'method', 'external_ref']),
           unnest([order_id::VARCHAR, method, external_ref]), unnest([NULL, 50, 100])
    FROM payments
),
breaches AS (
    SELECT table_name, row_key, column_name, 'fits' AS rule, 1 AS precedence
    FROM texts WHERE length(rtrim(given, ' ')) > most
    UNION ALL
    SELECT 'order_lines', line_id, 'subtotal', if(abs(product) >= 10000000000, 'fits', 'derived'), 1
    FROM (SELECT *, quantity * unit_price::DECIMAL(20, 2) AS product FROM order_lines)
    WHERE quantity > 0 AND subtotal <> product
    UNION ALL SELECT table_name, row_key, column_name, 'range', 2 FROM (${check_ranges})
    UNION ALL SELECT table_name, row_key, column_name, 'allowed', 3 FROM (${check_allowed})
    UNION ALL SELECT table_name, row_key, 'email', 'email', 4 FROM (${check_email})
    UNION ALL SELECT table_name, row_key, column_name, 'reference', 5 FROM (${check_references})
    UNION ALL
    SELECT table_name, row_key, column_name, 'unique', 6
    FROM texts
    WHERE table_name = 'categories' OR column_name IN ('email', 'sku', 'order_id')
    QUALIFY count(given) OVER (PARTITION BY table_name, given) > 1
)
SELECT table_name, row_key, column_name, arg_min(rule, precedence) AS rule
FROM breaches
WHERE table_name IN ('users', 'categories', 'products', 'shop_orders', 'order_lines', 'payments')
GROUP BY ALL
