SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       CASE WHEN count(reordered) > 0
            THEN CAST(sign(sum(reordered)) * ((20000 * abs(CAST(sum(reordered) AS HUGEINT)) + count(reordered)) // (2 * count(reordered))) AS DOUBLE) / 100
       END AS reorder_rate,
       CASE WHEN count(add_to_cart_order) > 0
            THEN CAST(sum(add_to_cart_order) AS DOUBLE) / count(add_to_cart_order) END AS mean_cart_position
FROM fact
GROUP BY product_id
