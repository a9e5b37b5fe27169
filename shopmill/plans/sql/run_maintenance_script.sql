-- A number after a table's name is the step whose result it holds.
WITH categories_2 AS (
    SELECT * FROM categories
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY name),
           name, '', true
    FROM unnest(['Gaming', 'Office']) standing(name) ANTI JOIN categories USING (name)
),
products_4 AS (WITH categories AS (FROM categories_2) FROM (${upsert_stock})),
products_5 AS (WITH products AS (FROM products_4) FROM (${reprice_by_category})),
products_6 AS (WITH products AS (FROM products_5) FROM (${restock})),
orders_7 AS (${cancel_stale_orders}),
categories_9 AS (
    WITH categories AS (FROM categories_2), products AS (FROM products_6) FROM (${delete_empty_categories})
),
lines_10 AS (WITH shop_orders AS (FROM orders_7) FROM (${delete_cancelled_lines})),
orders_11 AS (WITH shop_orders AS (FROM orders_7) FROM (${soft_delete_orders})),
products_12 AS (
    WITH products AS (FROM products_6), order_lines AS (FROM lines_10) FROM (${archive_products})
)
SELECT 1 AS step, 'inactive_user_log' AS table_name, count(*) AS rows_changed, count(*) AS rows_after
FROM users WHERE NOT is_active
UNION ALL SELECT 2, 'categories', count(*) - (SELECT count(*) FROM categories), count(*)
FROM categories_2
UNION ALL SELECT 3, 'payments', count(payment_id), count(payment_id) + (SELECT count(*) FROM payments)
FROM (${pay_pending_orders})
UNION ALL SELECT 4, 'products', count(*), (SELECT count(*) FROM products_4)
FROM (FROM products_4 EXCEPT FROM products)
UNION ALL SELECT 5, 'products', count(*), (SELECT count(*) FROM products_5)
FROM (FROM products_5 EXCEPT FROM products_4)
UNION ALL SELECT 6, 'products', count(*), (SELECT count(*) FROM products_6)
FROM (FROM products_6 EXCEPT FROM products_5)
UNION ALL SELECT 7, 'shop_orders', count(*), (SELECT count(*) FROM orders_7)
FROM (FROM orders_7 EXCEPT FROM shop_orders)
UNION ALL SELECT 8, 'users', count(*) FILTER (was_active IS DISTINCT FROM is_active), count(*)
FROM (${deactivate_non_buyers})
UNION ALL SELECT 9, 'categories', count(*) FILTER (deleted), count(*) FILTER (NOT deleted)
FROM categories_9
UNION ALL SELECT 10, 'order_lines', (SELECT count(*) FROM order_lines) - count(*), count(*)
FROM lines_10
UNION ALL SELECT 11, 'shop_orders', count(*), (SELECT count(*) FROM orders_11)
FROM (FROM orders_11 EXCEPT FROM orders_7)
UNION ALL SELECT 12, 'products', count(*) FILTER (location <> 'products'),
                 count(*) FILTER (location = 'products')
FROM products_12
