SELECT user_id, u.is_active AS was_active,
       if(user_id NOT IN (SELECT user_id FROM shop_orders), false, u.is_active) AS is_active,
       if(user_id IN (SELECT user_id FROM shop_orders), u.is_active, false) AS is_active_lenient
FROM users u
