SELECT dayofweek(ordered_at)::INT AS day_number,
       rpad(dayname(ordered_at), 9, ' ') AS weekday,
       count(*) AS order_count
FROM shop_orders
GROUP BY ALL
ORDER BY day_number NULLS LAST
