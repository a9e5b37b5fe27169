SELECT * FROM products UNION ALL SELECT * FROM (${first_deliveries})
