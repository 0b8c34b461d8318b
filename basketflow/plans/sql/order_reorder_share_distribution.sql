per_order AS (
    SELECT order_id, count(*) FILTER (WHERE reordered = 1) AS r_lines, count(reordered) AS f_lines
    FROM fact GROUP BY order_id
)
SELECT CAST((10 * r_lines) // f_lines AS INTEGER) AS bucket, count(*) AS orders
FROM per_order
WHERE f_lines > 0
GROUP BY 1
