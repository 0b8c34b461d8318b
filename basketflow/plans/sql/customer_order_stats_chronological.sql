numbered AS (
    SELECT user_id, order_id, order_number,
           row_number() OVER (PARTITION BY user_id ORDER BY order_number ASC, order_id ASC) AS first_rank,
           row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS last_rank
    FROM silver_orders
    WHERE order_number IS NOT NULL
)
SELECT s.user_id,
       f.order_id AS first_order_id,
       l.order_id AS last_order_id,
       s.total_orders
FROM customer_stats s
LEFT JOIN numbered f ON f.user_id = s.user_id AND f.first_rank = 1
LEFT JOIN numbered l ON l.user_id = s.user_id AND l.last_rank = 1
