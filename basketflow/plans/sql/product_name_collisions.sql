SELECT product_name, count(DISTINCT product_id) AS n_ids
FROM silver_products
GROUP BY product_name
HAVING count(DISTINCT product_id) > 1
