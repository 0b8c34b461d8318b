SELECT product_id, count(DISTINCT product_name) AS n_names, list_sort(list(DISTINCT product_name)) AS names
FROM silver_products
GROUP BY product_id
HAVING count(DISTINCT product_name) > 1
