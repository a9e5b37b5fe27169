SELECT * EXCLUDE (all_orders), shared_orders::DOUBLE * all_orders / (orders_a::DOUBLE * orders_b) AS lift
FROM (${frequent_pairs})
