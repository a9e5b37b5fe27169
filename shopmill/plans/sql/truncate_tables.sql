SELECT * FROM (${table_stats}) WHERE table_name IN ('users', 'categories', 'products')
UNION ALL SELECT unnest(['shop_orders', 'order_lines', 'payments']), 0, NULL, NULL
