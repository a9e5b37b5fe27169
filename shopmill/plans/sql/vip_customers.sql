SELECT user_id, name, sum(total)::DOUBLE / count(total) AS avg_ticket
FROM users JOIN shop_orders USING (user_id)
WHERE status IN ('PAID', 'DELIVERED')
GROUP BY user_id, name
HAVING sum(total) > 500 * count(total)
