-- One row per load line and field, with the fitted value as text and the first row rule it breaks.
-- Extra rows stand for a wrong number of fields ('*') and for a subtotal that does not fit.
WITH declared(table_name, place, column_name, kind, size, required, least, is_unique, parent) AS (
    VALUES
    ('users',       1, 'name',          'text',    100,  true,  NULL, false, NULL),
    ('users',       2, 'email',         'text',    100,  true,  NULL, true,  NULL),
    ('users',       3, 'password_hash', 'text',    255,  true,  NULL, false, NULL),
    ('users',       4, 'registered_at', 'time',    NULL, false, NULL, false, NULL),
    ('users',       5, 'is_active',     'boolean', NULL, false, NULL, false, NULL),
    ('users',       6, 'country',       'text',    50,   false, NULL, false, NULL),
    ('categories',  1, 'name',          'text',    50,   true,  NULL, true,  NULL),
    ('categories',  2, 'description',   'text',    NULL, false, NULL, false, NULL),
    ('products',    1, 'category_id',   'bigint',  NULL, false, NULL, false, 'categories'),
    ('products',    2, 'name',          'text',    150,  true,  NULL, false, NULL),
    ('products',    3, 'price',         'decimal', 8,    true,  0.01, false, NULL),
    ('products',    4, 'stock',         'int',     NULL, true,  0,    false, NULL),
    ('products',    5, 'sku',           'text',    20,   true,  NULL, true,  NULL),
    ('shop_orders', 1, 'user_id',       'bigint',  NULL, false, NULL, false, 'users'),
    ('shop_orders', 2, 'ordered_at',    'time',    NULL, false, NULL, false, NULL),
    ('shop_orders', 3, 'status',        'text',    20,   false, NULL, false, NULL),
    ('shop_orders', 4, 'total',         'decimal', 10,   false, NULL, false, NULL),
    ('order_lines', 1, 'order_id',      'bigint',  NULL, false, NULL, false, 'shop_orders'),
    ('order_lines', 2, 'product_id',    'bigint',  NULL, false, NULL, false, 'products'),
    ('order_lines', 3, 'quantity',      'int',     NULL, true,  1,    false, NULL),
    ('order_lines', 4, 'unit_price',    'decimal', 8,    true,  NULL, false, NULL),
    ('payments',    1, 'order_id',      'bigint',  NULL, false, NULL, true,  'shop_orders'),
    ('payments',    2, 'method',        'text',    50,   false, NULL, false, NULL),
    ('payments',    3, 'amount',        'decimal', 10,   true,  NULL, false, NULL)
),
lines AS (
    SELECT line_id, table_name, chunk_id, row_no, string_split(raw_text, chr(9)) AS parts,
           len(parts) = field_count AS well_formatted
    FROM bulk_lines
    JOIN (SELECT table_name, count(*) AS field_count FROM declared GROUP BY ALL) USING (table_name)
),
texts AS (
    SELECT * EXCLUDE (parts), nullif(parts[place], '\N') AS given, trim(given, ' ') AS bare
    FROM lines JOIN declared USING (table_name)
    WHERE well_formatted
),
typed AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN if(length(rtrim(given, ' ')) <= size, given[:size], given)
        WHEN kind = 'bigint' AND regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS BIGINT)::VARCHAR
        WHEN kind = 'int' AND regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS INT)::VARCHAR
        WHEN kind = 'decimal' AND regexp_full_match(bare, '[+-]?\d+(\.\d+)?') THEN coalesce(
            round(try_cast(regexp_extract(bare, '[+-]?\d+(\.\d{1,3})?') AS DECIMAL(30, 3)), 2)::VARCHAR,
            'infinity')
        WHEN kind = 'boolean' AND lower(bare) IN ('true', 'false', 't', 'f') THEN lower(bare)
        WHEN kind = 'time' AND bare NOT LIKE '0000%'
             AND regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
            THEN try_cast(bare AS TIMESTAMP)::VARCHAR
    END AS fitted
    FROM texts
),
checked AS (
    SELECT line_id, table_name, chunk_id, row_no, column_name, given, fitted, is_unique, parent, CASE
        WHEN given IS NOT NULL AND fitted IS NULL THEN 'type'
        WHEN given IS NULL AND required THEN 'required'
        WHEN kind = 'text' AND length(fitted) > size THEN 'fits'
        WHEN kind = 'decimal' AND abs(try_cast(fitted AS DOUBLE)) >= 10 ** size THEN 'fits'
        WHEN try_cast(fitted AS DECIMAL(30, 2)) < least THEN 'range'
        WHEN column_name = 'status'
             AND fitted NOT IN ('PENDING', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'allowed'
        WHEN column_name = 'method' AND fitted NOT IN ('CARD', 'PAYPAL', 'TRANSFER') THEN 'allowed'
        WHEN column_name = 'email' AND NOT regexp_full_match(fitted, ${email_pattern}) THEN 'email'
    END AS rule
    FROM typed
)
SELECT * FROM checked
UNION ALL BY NAME
SELECT line_id, table_name, chunk_id, row_no, '*' AS column_name, 'format' AS rule
FROM lines
WHERE NOT well_formatted
UNION ALL BY NAME
SELECT line_id, q.table_name, q.chunk_id, q.row_no, 'subtotal' AS column_name, 'fits' AS rule
FROM checked q JOIN checked p USING (line_id)
WHERE q.column_name = 'quantity' AND q.rule IS NULL AND p.column_name = 'unit_price' AND p.rule IS NULL
  AND abs(try_cast(q.fitted AS INT) * try_cast(p.fitted AS DECIMAL(20, 2))) >= 10000000000
