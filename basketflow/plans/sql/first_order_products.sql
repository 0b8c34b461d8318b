SELECT product_name, count(*) AS first_order_lines
FROM product_pairs
WHERE order_number = 1
GROUP BY product_name
ORDER BY first_order_lines DESC, product_name ASC NULLS LAST
LIMIT 20
