SELECT * REPLACE (stock + if(stock < 5, 50, 0) AS stock) FROM products
