SELECT product_id, stock, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       if(units_sold > 0, stock::DOUBLE * 100 / units_sold, NULL) AS days_of_cover
FROM products LEFT JOIN (
    FROM order_lines JOIN shop_orders USING (order_id)
    WHERE status IS DISTINCT FROM 'CANCELLED'
      AND ordered_at >= TIMESTAMP '2024-09-23' AND ordered_at < TIMESTAMP '2025-01-01'
) USING (product_id)
GROUP BY product_id, stock
