counts AS (
    SELECT 'aisles' AS check_table, 'total_rows' AS check_name, count(*) AS value FROM silver_aisles
    UNION ALL SELECT 'aisles', 'null_aisle_id', count(*) - count(aisle_id) FROM silver_aisles
    UNION ALL SELECT 'aisles', 'null_aisle', count(*) - count(aisle) FROM silver_aisles
    UNION ALL SELECT 'aisles', 'duplicate_keys', count(*) FROM (SELECT aisle_id FROM silver_aisles GROUP BY aisle_id HAVING count(*) > 1)
    UNION ALL SELECT 'aisles', 'bronze_count', count(*) FROM aisles
    UNION ALL SELECT 'aisles', 'silver_count', count(*) FROM silver_aisles
    UNION ALL SELECT 'departments', 'total_rows', count(*) FROM silver_departments
    UNION ALL SELECT 'departments', 'null_department_id', count(*) - count(department_id) FROM silver_departments
    UNION ALL SELECT 'departments', 'null_department', count(*) - count(department) FROM silver_departments
    UNION ALL SELECT 'departments', 'duplicate_keys', count(*) FROM (SELECT department_id FROM silver_departments GROUP BY department_id HAVING count(*) > 1)
    UNION ALL SELECT 'departments', 'bronze_count', count(*) FROM departments
    UNION ALL SELECT 'departments', 'silver_count', count(*) FROM silver_departments
    UNION ALL SELECT 'order_lines', 'total_rows', count(*) FROM silver_order_lines
    UNION ALL SELECT 'order_lines', 'null_order_id', count(*) - count(order_id) FROM silver_order_lines
    UNION ALL SELECT 'order_lines', 'null_product_id', count(*) - count(product_id) FROM silver_order_lines
    UNION ALL SELECT 'order_lines', 'duplicate_keys', count(*) FROM (SELECT order_id, product_id FROM silver_order_lines GROUP BY order_id, product_id HAVING count(*) > 1)
    UNION ALL SELECT 'order_lines', 'bronze_count', count(*) FROM order_lines
    UNION ALL SELECT 'order_lines', 'silver_count', count(*) FROM silver_order_lines
    UNION ALL SELECT 'order_lines', 'reorder_flag_values', count(*) FROM (SELECT DISTINCT reordered FROM silver_order_lines)
    UNION ALL SELECT 'orders', 'total_rows', count(*) FROM silver_orders
    UNION ALL SELECT 'orders', 'null_order_id', count(*) - count(order_id) FROM silver_orders
    UNION ALL SELECT 'orders', 'null_user_id', count(*) - count(user_id) FROM silver_orders
    UNION ALL SELECT 'orders', 'duplicate_keys', count(*) FROM (SELECT order_id FROM silver_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'orders', 'bronze_count', count(*) FROM shop_orders WHERE eval_set = 'prior'
    UNION ALL SELECT 'orders', 'silver_count', count(*) FROM silver_orders
    UNION ALL SELECT 'products', 'total_rows', count(*) FROM silver_products
    UNION ALL SELECT 'products', 'null_product_id', count(*) - count(product_id) FROM silver_products
    UNION ALL SELECT 'products', 'null_product_name', count(*) - count(product_name) FROM silver_products
    UNION ALL SELECT 'products', 'null_aisle_id', count(*) - count(aisle_id) FROM silver_products
    UNION ALL SELECT 'products', 'null_department_id', count(*) - count(department_id) FROM silver_products
    UNION ALL SELECT 'products', 'duplicate_keys', count(*) FROM (SELECT product_id FROM silver_products GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'products', 'bronze_count', count(*) FROM products
    UNION ALL SELECT 'products', 'silver_count', count(*) FROM silver_products
    UNION ALL SELECT 'products', 'invalid_aisles', count(*) FROM silver_products p
        WHERE NOT EXISTS (SELECT 1 FROM silver_aisles a WHERE a.aisle_id = p.aisle_id)
)
SELECT check_table, check_name, CAST(value AS BIGINT) AS value FROM counts
