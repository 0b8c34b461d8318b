SELECT product_name, count(*) AS first_in_cart
FROM product_pairs
WHERE add_to_cart_order = 1
GROUP BY product_name
ORDER BY first_in_cart DESC, product_name ASC NULLS LAST
LIMIT 20
