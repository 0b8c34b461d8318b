SELECT product_id, count(*) AS line_count FROM silver_order_lines GROUP BY product_id
