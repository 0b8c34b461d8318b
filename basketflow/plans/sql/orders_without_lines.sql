SELECT order_id, user_id, order_number FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_order_lines l WHERE l.order_id = o.order_id)
