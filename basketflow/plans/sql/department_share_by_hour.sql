per_dept AS (
    SELECT order_hour_of_day AS "24hr_clock", department_name, count(*) AS lines
    FROM product_pairs GROUP BY order_hour_of_day, department_name
)
SELECT "24hr_clock", department_name, lines,
       CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY "24hr_clock") AS share
FROM per_dept
