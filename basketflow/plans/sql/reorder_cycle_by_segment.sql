SELECT c.customer_segment, f.reorder_cycle AS reorder_cycle_label, count(DISTINCT f.order_id) AS total_orders
FROM fact f JOIN dim_customers c ON f.user_id = c.user_id
GROUP BY c.customer_segment, f.reorder_cycle
