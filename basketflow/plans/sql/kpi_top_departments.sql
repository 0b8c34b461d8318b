SELECT department_name, count(*) AS total_orders
FROM product_pairs
GROUP BY department_name
ORDER BY total_orders DESC, department_name ASC NULLS LAST
LIMIT 20
