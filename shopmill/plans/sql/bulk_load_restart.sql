WITH loaded AS (
    SELECT table_name, row_no, CASE table_name
        WHEN 'order_lines'
            THEN try_cast(fitted['quantity'] AS INT) * try_cast(fitted['unit_price'] AS DECIMAL(20, 2))
        ELSE try_cast(coalesce(fitted['price'], fitted['total'], fitted['amount']) AS DECIMAL(20, 2))
    END AS money
    FROM (${load_rows}) JOIN (${bulk_load_shop}) USING (table_name, chunk_id)
    WHERE outcome = 'loaded'
)
SELECT table_name, count(row_no) AS row_count, count(DISTINCT row_no) AS distinct_keys,
       min(row_no) AS min_key, max(row_no) AS max_key, sum(money) AS money_sum
FROM unnest(['users', 'categories', 'products', 'shop_orders', 'order_lines', 'payments']) t(table_name)
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
