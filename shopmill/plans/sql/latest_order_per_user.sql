SELECT DISTINCT ON (user_id) user_id, order_id, ordered_at, total
FROM shop_orders
ORDER BY ordered_at DESC NULLS FIRST, order_id DESC
