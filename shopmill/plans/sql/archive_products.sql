SELECT *,
       if(due AND NOT bool_or(blocked) OVER (), 'archived_products', 'products') AS location,
       if(due AND NOT blocked, 'archived_products', 'products') AS location_lenient
FROM (
    SELECT product_id, due, due AND EXISTS (FROM order_lines l WHERE l.product_id = p.product_id) AS blocked
    FROM (SELECT *, (stock = 0 AND created_at < TIMESTAMP '2023-01-01') IS TRUE AS due FROM products) p
)
