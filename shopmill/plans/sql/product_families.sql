WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM (${frequent_pairs})
    WHERE shared_orders::HUGEINT * all_orders >= 5 * orders_a::HUGEINT * orders_b
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE neighbour > origin
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
