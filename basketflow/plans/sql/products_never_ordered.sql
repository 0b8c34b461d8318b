SELECT product_id, product_name FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_order_lines l WHERE l.product_id = p.product_id)
