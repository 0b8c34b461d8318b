ks AS (SELECT CAST(k AS INTEGER) AS order_k FROM range(1, (SELECT max(total_orders) + 1 FROM dim_customers)) t(k))
SELECT ks.order_k,
       (SELECT count(*) FROM dim_customers WHERE total_orders >= ks.order_k) AS customers,
       CAST((SELECT count(*) FROM dim_customers WHERE total_orders >= ks.order_k) AS DOUBLE)
           / (SELECT count(*) FROM dim_customers) AS share
FROM ks
