SELECT p.product_id, p.name, c.name AS category, p.price,
       rank() OVER (PARTITION BY category_id ORDER BY p.price DESC) AS price_rank
FROM products p JOIN categories c USING (category_id)
QUALIFY price_rank <= 3
