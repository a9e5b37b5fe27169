SELECT user_id FROM users ANTI JOIN shop_orders USING (user_id)
