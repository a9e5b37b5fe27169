SELECT product_id, revenue, row_number() OVER best_first AS overall_rank,
       sum(revenue) OVER best_first AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS running_share,
       if(category_id IS NULL, NULL, rank() OVER (PARTITION BY category_id ORDER BY revenue DESC))
           AS category_rank
FROM (
    SELECT product_id, category_id, coalesce(sum(subtotal), 0) AS revenue
    FROM products LEFT JOIN order_lines USING (product_id)
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
