SELECT basket_size, count(*) AS orders
FROM (SELECT order_id, count(*) AS basket_size FROM fact GROUP BY order_id)
GROUP BY basket_size
