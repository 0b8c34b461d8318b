SELECT order_day, count(DISTINCT order_id) AS total_orders
FROM fact
GROUP BY order_day
ORDER BY total_orders DESC, order_day ASC NULLS LAST
