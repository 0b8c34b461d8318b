per_pair AS (
    SELECT user_id, product_id, count(DISTINCT order_number) AS purchases,
           min(order_number) AS first_number, max(order_number) AS last_number
    FROM fact
    WHERE order_number IS NOT NULL
    GROUP BY user_id, product_id
    HAVING count(DISTINCT order_number) >= 2
),
per_product AS (
    SELECT product_id, count(*) AS repeat_customers, sum(purchases - 1) AS repurchases,
           sum(last_number - first_number) AS span
    FROM per_pair GROUP BY product_id
)
SELECT product_id, repeat_customers, CAST(repurchases AS BIGINT) AS repurchases,
       CASE WHEN repurchases > 0
            THEN CAST(sign(span) * ((200 * abs(CAST(span AS HUGEINT)) + repurchases) // (2 * repurchases)) AS DOUBLE) / 100
       END AS mean_orders_between
FROM per_product
