SELECT category, revenue FROM (${stream_category_revenue}) WHERE above_threshold
