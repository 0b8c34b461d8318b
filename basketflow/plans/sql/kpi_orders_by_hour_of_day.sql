SELECT order_hour_of_day AS "24hr_clock", order_hour_am_pm AS am_pm, count(DISTINCT order_id) AS total_orders
FROM fact
GROUP BY order_hour_of_day, order_hour_am_pm
ORDER BY total_orders DESC, "24hr_clock" ASC NULLS LAST, am_pm ASC NULLS LAST
