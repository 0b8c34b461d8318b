SELECT * FROM silver_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = l.order_id)
