SELECT CASE WHEN count(total_orders) > 0
            THEN CAST(sign(sum(total_orders)) * ((200 * abs(CAST(sum(total_orders) AS HUGEINT)) + count(total_orders)) // (2 * count(total_orders))) AS DOUBLE) / 100
       END AS avg_orders_per_customer
FROM dim_customers
