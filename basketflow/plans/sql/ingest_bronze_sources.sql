SELECT 'bronze_aisles' AS table_name, count(*) AS row_count FROM aisles
UNION ALL SELECT 'bronze_departments', count(*) FROM departments
UNION ALL SELECT 'bronze_products', count(*) FROM products
UNION ALL SELECT 'bronze_orders', count(*) FROM shop_orders
UNION ALL SELECT 'bronze_order_products_prior', count(*) FROM order_lines
UNION ALL SELECT 'expected_kpis', count(*) FROM kpi_expected
