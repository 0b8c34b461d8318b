dept_baskets AS (SELECT DISTINCT order_id, department_name FROM product_pairs),
n AS (SELECT count(DISTINCT order_id) AS n FROM dept_baskets),
supports AS (SELECT department_name, count(*) AS orders FROM dept_baskets GROUP BY department_name),
pairs AS (
    SELECT a.department_name AS department_a, b.department_name AS department_b, count(*) AS orders
    FROM dept_baskets a JOIN dept_baskets b ON a.order_id = b.order_id AND a.department_name < b.department_name
    GROUP BY 1, 2
)
SELECT p.department_a, p.department_b, p.orders,
       CAST(p.orders AS DOUBLE) * (SELECT n FROM n) / (CAST(sa.orders AS DOUBLE) * CAST(sb.orders AS DOUBLE)) AS lift
FROM pairs p
JOIN supports sa ON sa.department_name = p.department_a
JOIN supports sb ON sb.department_name = p.department_b
