catalogue AS (
    SELECT product_id, min(product_name) AS product_name, min(aisle_id) AS aisle_id FROM silver_products GROUP BY product_id
),
single AS (
    SELECT user_id, aisle_id, order_number, min(product_id) AS product_id
    FROM fact JOIN catalogue USING (product_id)
    GROUP BY user_id, aisle_id, order_number
    HAVING count(DISTINCT product_id) = 1
),
switched AS (
    SELECT a.aisle_id, a.product_id, b.product_id AS substitute_id, count(*) AS switches
    FROM single a
    JOIN single b ON a.user_id = b.user_id AND a.aisle_id = b.aisle_id AND b.order_number = a.order_number + 1
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
),
judged AS (
    SELECT *, CAST(sum(switches) OVER (PARTITION BY product_id) AS DOUBLE) * sum(switches) OVER (PARTITION BY substitute_id)
              / sum(switches) OVER (PARTITION BY aisle_id) AS expected_switches
    FROM switched
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY switches - expected_switches DESC, substitute_id) AS INT) AS rank
    FROM judged WHERE switches >= 2 AND switches > expected_switches
)
SELECT r.product_id, p.product_name, rank, substitute_id, s.product_name AS substitute_name, switches, expected_switches
FROM ranked r
JOIN catalogue p ON p.product_id = r.product_id
JOIN catalogue s ON s.product_id = r.substitute_id
WHERE rank <= 5
