WITH declared(table_names, ddl) AS (
    VALUES
    (['users'], 'user_id bigint, name string, email string, password_hash string, '
                || 'registered_at timestamp_ntz, is_active boolean, country string'),
    (['categories'], 'category_id bigint, name string, description string, is_active boolean'),
    (['products', 'archived_products'], 'product_id bigint, category_id bigint, name string, '
                || 'price decimal(10,2), stock int, sku string, created_at timestamp_ntz'),
    (['shop_orders'], 'order_id bigint, user_id bigint, ordered_at timestamp_ntz, status string, '
                || 'total decimal(12,2)'),
    (['order_lines'], 'line_id bigint, order_id bigint, product_id bigint, quantity int, '
                || 'unit_price decimal(10,2), subtotal decimal(12,2)'),
    (['payments'], 'payment_id bigint, order_id bigint, paid_at timestamp_ntz, method string, '
                || 'amount decimal(12,2), external_ref string'),
    (['inactive_user_log'], 'log_id bigint, user_id bigint, reported_at timestamp_ntz')
),
listed AS (
    SELECT table_name, string_split(unnest(entries), ' ') AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT unnest(table_names) AS table_name, string_split(ddl, ', ') AS entries FROM declared)
),
counts AS (
    SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM users
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM categories
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_lines
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
),
filled AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME name VALUE not_null)
SELECT l.table_name, entry[1] AS column_name, place::INT AS column_no, entry[2] AS data_type,
       coalesce(f.row_count, 0) AS row_count, coalesce(f.row_count - not_null, 0) AS null_count
FROM listed l LEFT JOIN filled f ON f.table_name = l.table_name AND f.name = entry[1]
