SELECT 'sales_detail' AS report, count(*) AS row_count, sum(subtotal) AS money_sum
FROM (${sales_detail})
UNION ALL SELECT 'products_above_category_avg', count(*), sum(price) FROM (${products_above_category_avg})
UNION ALL SELECT 'category_revenue', count(*), sum(revenue) FROM (${category_revenue})
UNION ALL SELECT 'latest_order_per_user', count(*), sum(total) FROM (${latest_order_per_user})
UNION ALL SELECT 'users_without_orders', count(*), NULL FROM (${users_without_orders})
UNION ALL SELECT 'vip_customers', count(*), NULL FROM (${vip_customers})
UNION ALL SELECT 'price_tiers', count(*), sum(price) FROM (${price_tiers})
UNION ALL SELECT 'orders_by_weekday', count(*), NULL FROM (${orders_by_weekday})
UNION ALL SELECT 'users_by_email_domain', count(*), NULL FROM (${users_by_email_domain})
UNION ALL SELECT 'top_priced_per_category', count(*), sum(price) FROM (${top_priced_per_category})
