per_order AS (SELECT order_hour_of_day, order_id, count(*) AS lines FROM fact GROUP BY order_hour_of_day, order_id),
per_hour AS (
    SELECT order_hour_of_day AS "24hr_clock", count(*) AS orders, CAST(sum(lines) AS BIGINT) AS lines
    FROM per_order GROUP BY order_hour_of_day
)
SELECT "24hr_clock", orders, lines,
       CAST(((200 * CAST(lines AS HUGEINT)) + orders) // (2 * orders) AS DOUBLE) / 100 AS avg_basket_size
FROM per_hour
