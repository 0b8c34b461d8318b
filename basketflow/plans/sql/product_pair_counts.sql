basket_items AS (SELECT DISTINCT order_id, product_id FROM fact)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM basket_items a
JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
ORDER BY orders DESC, product_a ASC, product_b ASC
LIMIT 100
