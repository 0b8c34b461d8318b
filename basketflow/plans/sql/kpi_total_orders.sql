SELECT count(DISTINCT order_id) AS total_orders FROM fact
