SELECT product_id, name, price,
       CASE WHEN price < 50 THEN 'Budget' WHEN price <= 200 THEN 'Standard' ELSE 'Premium' END AS tier
FROM products
