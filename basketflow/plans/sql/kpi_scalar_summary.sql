f AS (
    SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS total_orders,
           CAST(count(DISTINCT user_id) AS DOUBLE) AS total_customers,
           CASE WHEN count(reordered) > 0
                THEN CAST(sign(sum(reordered)) * ((20000 * abs(CAST(sum(reordered) AS HUGEINT)) + count(reordered)) // (2 * count(reordered))) AS DOUBLE) / 100
           END AS reorder_rate
    FROM fact
),
r AS (
    SELECT CASE WHEN count(days_since_prior_order) > 0
                THEN CAST(sign(sum(days_since_prior_order)) * ((200 * abs(CAST(sum(days_since_prior_order) AS HUGEINT)) + count(days_since_prior_order)) // (2 * count(days_since_prior_order))) AS DOUBLE) / 100
           END AS avg_reorder_cycle
    FROM fact
    WHERE reordered = 1
),
c AS (
    SELECT CASE WHEN count(total_orders) > 0
                THEN CAST(sign(sum(total_orders)) * ((200 * abs(CAST(sum(total_orders) AS HUGEINT)) + count(total_orders)) // (2 * count(total_orders))) AS DOUBLE) / 100
           END AS avg_orders_per_customer,
           CASE WHEN count(*) > 0
                THEN CAST(((20000 * CAST(count(*) FILTER (WHERE total_orders > 1) AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           END AS pct_repeat_customers
    FROM dim_customers
),
o AS (
    SELECT CASE WHEN count(days_since_prior_order) > 0
                THEN CAST(sign(sum(days_since_prior_order)) * ((200 * abs(CAST(sum(days_since_prior_order) AS HUGEINT)) + count(days_since_prior_order)) // (2 * count(days_since_prior_order))) AS DOUBLE) / 100
           END AS avg_days_between_orders
    FROM silver_orders
)
SELECT 'total_orders' AS metric, total_orders AS value FROM f
UNION ALL SELECT 'avg_orders_per_customer', avg_orders_per_customer FROM c
UNION ALL SELECT 'total_customers', total_customers FROM f
UNION ALL SELECT 'pct_repeat_customers', pct_repeat_customers FROM c
UNION ALL SELECT 'reorder_rate', reorder_rate FROM f
UNION ALL SELECT 'avg_days_between_orders', avg_days_between_orders FROM o
UNION ALL SELECT 'avg_reorder_cycle', avg_reorder_cycle FROM r
