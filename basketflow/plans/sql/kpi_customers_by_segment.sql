SELECT customer_segment, count(*) AS total_customers
FROM dim_customers
WHERE user_id IN (SELECT user_id FROM fact)
GROUP BY customer_segment
ORDER BY total_customers DESC, customer_segment ASC NULLS LAST
