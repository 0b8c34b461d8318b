SELECT 'silver_aisles' AS table_name, aisle_id AS key_value, count(*) AS cnt FROM silver_aisles GROUP BY aisle_id HAVING count(*) > 1
UNION ALL SELECT 'silver_departments', department_id, count(*) FROM silver_departments GROUP BY department_id HAVING count(*) > 1
UNION ALL SELECT 'silver_order_lines', order_id || ':' || product_id, count(*) FROM silver_order_lines GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL SELECT 'silver_orders', order_id, count(*) FROM silver_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'silver_products', product_id, count(*) FROM silver_products GROUP BY product_id HAVING count(*) > 1
