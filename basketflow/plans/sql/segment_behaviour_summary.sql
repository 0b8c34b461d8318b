per_user AS (
    SELECT user_id, count(*) AS lines, sum(reordered) AS r_sum, count(reordered) AS r_cnt
    FROM fact GROUP BY user_id
),
per_segment AS (
    SELECT c.customer_segment, c.segment_sort, count(*) AS customers, count(u.lines) AS active_customers,
           COALESCE(sum(u.lines), 0) AS lines, sum(u.r_sum) AS r_sum, COALESCE(sum(u.r_cnt), 0) AS r_cnt
    FROM dim_customers c LEFT JOIN per_user u ON c.user_id = u.user_id
    GROUP BY c.customer_segment, c.segment_sort
)
SELECT customer_segment, segment_sort, customers, active_customers, CAST(lines AS BIGINT) AS lines,
       CASE WHEN r_cnt > 0
            THEN CAST(sign(r_sum) * ((20000 * abs(CAST(r_sum AS HUGEINT)) + r_cnt) // (2 * r_cnt)) AS DOUBLE) / 100
       END AS reorder_rate
FROM per_segment
