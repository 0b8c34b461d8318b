SELECT CASE WHEN count(days_since_prior_order) > 0
            THEN CAST(sign(sum(days_since_prior_order)) * ((200 * abs(CAST(sum(days_since_prior_order) AS HUGEINT)) + count(days_since_prior_order)) // (2 * count(days_since_prior_order))) AS DOUBLE) / 100
       END AS avg_days_between_orders
FROM silver_orders
