SELECT product_id, stock FROM products SEMI JOIN purchase_requests USING (product_id)
