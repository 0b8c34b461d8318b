per_user AS (
    SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
           sum(reordered) AS r_sum, count(reordered) AS r_cnt
    FROM fact GROUP BY user_id
),
gaps AS (
    SELECT user_id, sum(days_since_prior_order) AS g_sum, count(days_since_prior_order) AS g_cnt
    FROM silver_orders GROUP BY user_id
)
SELECT u.user_id, u.orders, u.lines,
       CAST(((200 * CAST(u.lines AS HUGEINT)) + u.orders) // (2 * u.orders) AS DOUBLE) / 100 AS avg_basket_size,
       CASE WHEN u.r_cnt > 0
            THEN CAST(sign(u.r_sum) * ((20000 * abs(CAST(u.r_sum AS HUGEINT)) + u.r_cnt) // (2 * u.r_cnt)) AS DOUBLE) / 100
       END AS reorder_rate,
       CASE WHEN g.g_cnt > 0
            THEN CAST(sign(g.g_sum) * ((200 * abs(CAST(g.g_sum AS HUGEINT)) + g.g_cnt) // (2 * g.g_cnt)) AS DOUBLE) / 100
       END AS avg_days_between_orders
FROM per_user u LEFT JOIN gaps g ON u.user_id = g.user_id
