SELECT department_name, aisle_name, 0 AS level, count(*) AS lines FROM product_pairs GROUP BY department_name, aisle_name
UNION ALL SELECT department_name, NULL, 1, count(*) FROM product_pairs GROUP BY department_name
UNION ALL SELECT NULL, NULL, 2, count(*) FROM product_pairs HAVING count(*) > 0
