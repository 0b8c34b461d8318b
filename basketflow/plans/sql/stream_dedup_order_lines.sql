SELECT DISTINCT * FROM silver_order_lines
