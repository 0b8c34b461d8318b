kpi_counts AS (
    SELECT 'gold_total_orders' AS table_name, CAST(1 AS BIGINT) AS row_count
    UNION ALL SELECT 'gold_avg_orders_per_customer', 1
    UNION ALL SELECT 'gold_total_customers', 1
    UNION ALL SELECT 'gold_pct_repeat_customers', 1
    UNION ALL SELECT 'gold_reorder_rate', 1
    UNION ALL SELECT 'gold_orders_by_day_of_week', count(DISTINCT order_day) FROM fact
    UNION ALL SELECT 'gold_orders_by_hour_of_day', count(*) FROM (SELECT DISTINCT order_hour_of_day, order_hour_am_pm FROM fact)
    UNION ALL SELECT 'gold_customers_by_order_segment', count(DISTINCT customer_segment) FROM dim_customers WHERE user_id IN (SELECT user_id FROM fact)
    UNION ALL SELECT 'gold_orders_by_reorder_cycle', count(*) FROM (SELECT DISTINCT reorder_cycle FROM fact)
    UNION ALL SELECT 'gold_top_products_by_orders', least(count(DISTINCT product_name), 20) FROM product_pairs
    UNION ALL SELECT 'gold_top_departments_by_orders', least(count(DISTINCT department_name), 20) FROM product_pairs
    UNION ALL SELECT 'gold_avg_days_between_orders', 1
    UNION ALL SELECT 'gold_avg_days_reorder_cycle', 1
),
report AS (
    SELECT 'bronze_aisles' AS table_name, count(*) AS row_count FROM aisles
    UNION ALL SELECT 'bronze_departments', count(*) FROM departments
    UNION ALL SELECT 'bronze_products', count(*) FROM products
    UNION ALL SELECT 'bronze_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'bronze_order_products_prior', count(*) FROM order_lines
    UNION ALL SELECT 'expected_kpis', count(*) FROM kpi_expected
    UNION ALL SELECT 'silver_aisles', count(*) FROM silver_aisles
    UNION ALL SELECT 'silver_departments', count(*) FROM silver_departments
    UNION ALL SELECT 'silver_products', count(*) FROM silver_products
    UNION ALL SELECT 'silver_order_lines', count(*) FROM silver_order_lines
    UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
    UNION ALL SELECT 'gold_fact_order_lines', count(*) FROM fact
    UNION ALL SELECT 'gold_dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'gold_dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT table_name, row_count FROM kpi_counts
    UNION ALL SELECT 'excel_validation_sample_co', count(*) FROM fact f
        JOIN (SELECT user_id FROM dim_customers ORDER BY md5('42:' || user_id), user_id LIMIT 5000) s ON f.user_id = s.user_id
        JOIN dim_products p ON f.product_id = p.product_id
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM report
