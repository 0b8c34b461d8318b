SELECT reorder_cycle AS reorder_cycle_label, count(*) AS total_orders
FROM fact
GROUP BY reorder_cycle
ORDER BY total_orders DESC, reorder_cycle_label ASC NULLS LAST
