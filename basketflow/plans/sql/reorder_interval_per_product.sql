numbered AS (
    SELECT DISTINCT user_id, order_id, order_number, days_since_prior_order FROM silver_orders WHERE order_number IS NOT NULL
),
dated AS (
    SELECT *, sum(COALESCE(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day FROM numbered
),
bought AS (
    SELECT DISTINCT user_id, product_id, order_number, day FROM dated JOIN silver_order_lines USING (order_id)
),
gaps AS (
    SELECT product_id, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS gap FROM bought
)
SELECT product_id, count(*) AS intervals, CAST(median(gap) AS DOUBLE) AS median_days
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id
