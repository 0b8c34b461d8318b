SELECT CASE WHEN count(*) > 0
            THEN CAST(((20000 * CAST(count(*) FILTER (WHERE total_orders > 1) AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
       END AS pct_repeat_customers
FROM dim_customers
