SELECT user_id, count(*) AS orders, CAST(sum(days_since_prior_order) AS BIGINT) AS tenure_days
FROM (SELECT DISTINCT * FROM silver_orders)
GROUP BY user_id
