SELECT aisle_name, count(*) AS total_orders
FROM product_pairs
GROUP BY aisle_name
ORDER BY total_orders DESC, aisle_name ASC NULLS LAST
LIMIT 20
