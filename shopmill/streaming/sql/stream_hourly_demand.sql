SELECT date_trunc('hour', requested_at) AS hour_start, category_id, count(*) AS request_count,
       coalesce(sum(total), 0) AS requested_total
FROM (SELECT DISTINCT * FROM purchase_requests) LEFT JOIN products USING (product_id)
WHERE requested_at IS NOT NULL
GROUP BY hour_start, category_id
