SELECT 'aisles' AS table_name, (SELECT count(*) FROM aisles) AS bronze_count, (SELECT count(*) FROM silver_aisles) AS silver_count
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM silver_departments)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM silver_order_lines)
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders WHERE eval_set = 'prior'), (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM silver_products)
