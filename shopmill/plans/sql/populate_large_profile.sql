SELECT table_name, row_count, if(row_count > 0, 1, NULL)::BIGINT AS min_key, nullif(row_count, 0) AS max_key,
       (nullif(row_count, 0) * worth)::DECIMAL(38, 2) AS money_sum, 0::BIGINT AS violations
FROM (
    SELECT table_name, worth, coalesce(per_user * (SELECT count(*) FROM users), 50) AS row_count
    FROM (VALUES ('users', 1, NULL), ('categories', NULL, NULL), ('products', 1, NULL),
                 ('shop_orders', 10, 100), ('order_lines', 5, 50), ('payments', 5, 100)
    ) sizes(table_name, per_user, worth)
)
