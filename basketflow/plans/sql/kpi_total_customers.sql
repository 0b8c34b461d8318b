SELECT count(DISTINCT user_id) AS total_customers FROM fact
