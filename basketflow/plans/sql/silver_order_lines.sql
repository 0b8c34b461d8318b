SELECT * FROM silver_order_lines
