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
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM kpi_counts
