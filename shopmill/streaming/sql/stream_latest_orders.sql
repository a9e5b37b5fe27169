SELECT n.user_id, order_count, order_id, ordered_at, total
FROM (${latest_order_per_user}) n
JOIN (SELECT user_id, count(*) AS order_count FROM shop_orders GROUP BY user_id) c
  ON n.user_id IS NOT DISTINCT FROM c.user_id
