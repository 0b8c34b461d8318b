SELECT 'silver_aisles' AS table_name, count(*) AS row_count FROM silver_aisles
UNION ALL SELECT 'silver_departments', count(*) FROM silver_departments
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_order_lines', count(*) FROM silver_order_lines
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
