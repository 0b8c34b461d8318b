SELECT product_name, count(*) AS total_orders
FROM product_pairs
GROUP BY product_name
ORDER BY total_orders DESC, product_name ASC NULLS LAST
LIMIT 20
