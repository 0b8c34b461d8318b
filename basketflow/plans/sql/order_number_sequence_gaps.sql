per_user AS (
    SELECT user_id, count(*) AS order_rows, count(DISTINCT order_number) AS distinct_numbers,
           min(order_number) AS min_number, max(order_number) AS max_number,
           count(*) FILTER (WHERE order_number IS NULL) AS null_rows
    FROM silver_orders
    GROUP BY user_id
)
SELECT user_id, order_rows, distinct_numbers, max_number
FROM per_user
WHERE NOT (null_rows = 0 AND distinct_numbers = order_rows AND min_number = 1 AND max_number = order_rows)
   OR max_number IS NULL
