SELECT order_day, order_hour_of_day AS "24hr_clock", count(DISTINCT order_id) AS total_orders
FROM fact
GROUP BY order_day, order_hour_of_day
