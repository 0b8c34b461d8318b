SELECT 'gold_fact_order_lines' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'gold_dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold_dim_customers', count(*) FROM dim_customers
