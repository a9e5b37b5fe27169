-- If one new price does not fit, the change is refused and all prices stay.
SELECT * EXCLUDE (new_price)
       REPLACE (if(max(abs(new_price)) OVER () < 100000000, new_price, price)::DECIMAL(10, 2) AS price)
FROM (
    SELECT p.*, if(contains(lower(c.description), 'luxury'), round(price * 1.10, 2), price) AS new_price
    FROM products p LEFT JOIN categories c USING (category_id)
)
