WITH texts(table_name, row_key, column_name, given, most) AS (
    SELECT 'signups', signup_id, 'name', name, 100 FROM signups
    UNION SELECT 'signups', signup_id, 'email', email, 100 FROM signups
    UNION SELECT 'signups', signup_id, 'password_hash', password_hash, 255 FROM signups
    UNION SELECT 'signups', signup_id, 'country', country, 50 FROM signups
    UNION SELECT 'product_feed', feed_id, 'sku', sku, 20 FROM product_feed
    UNION SELECT 'product_feed', feed_id, 'name', name, 150 FROM product_feed
)
SELECT table_name, row_key, column_name,
       if(trim(given[most + 1:], ' ') = '', 'adjusted', 'rejected') AS verdict,
       if(verdict = 'adjusted', given[:most], NULL) AS fitted_text,
       NULL::DECIMAL(10, 2) AS fitted_price
FROM texts
WHERE length(given) > most
UNION
SELECT 'product_feed', feed_id, 'price',
       if(abs(round(price, 2)) >= 100000000, 'rejected', 'adjusted'),
       NULL, try_cast(round(price, 2) AS DECIMAL(10, 2))
FROM product_feed
WHERE abs(round(price, 2)) >= 100000000 OR round(price, 2) <> price
