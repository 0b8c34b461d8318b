SELECT 'silver_aisles' AS table_name, 'aisle_id' AS column_name, count(*) AS total_rows, count(aisle_id) AS non_null FROM silver_aisles
UNION ALL SELECT 'silver_aisles', 'aisle', count(*), count(aisle) FROM silver_aisles
UNION ALL SELECT 'silver_departments', 'department_id', count(*), count(department_id) FROM silver_departments
UNION ALL SELECT 'silver_departments', 'department', count(*), count(department) FROM silver_departments
UNION ALL SELECT 'silver_order_lines', 'order_id', count(*), count(order_id) FROM silver_order_lines
UNION ALL SELECT 'silver_order_lines', 'product_id', count(*), count(product_id) FROM silver_order_lines
UNION ALL SELECT 'silver_orders', 'order_id', count(*), count(order_id) FROM silver_orders
UNION ALL SELECT 'silver_orders', 'user_id', count(*), count(user_id) FROM silver_orders
UNION ALL SELECT 'silver_products', 'product_id', count(*), count(product_id) FROM silver_products
UNION ALL SELECT 'silver_products', 'product_name', count(*), count(product_name) FROM silver_products
UNION ALL SELECT 'silver_products', 'aisle_id', count(*), count(aisle_id) FROM silver_products
UNION ALL SELECT 'silver_products', 'department_id', count(*), count(department_id) FROM silver_products
