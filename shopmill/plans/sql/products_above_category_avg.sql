SELECT product_id, name, price, category_id
FROM products
WHERE category_id IS NOT NULL
WINDOW peers AS (PARTITION BY category_id)
QUALIFY price * count(*) OVER peers > sum(price) OVER peers
