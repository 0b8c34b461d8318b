SELECT aisle_name, count(*) AS lines,
       CASE WHEN count(reordered) > 0
            THEN CAST(sign(sum(reordered)) * ((20000 * abs(CAST(sum(reordered) AS HUGEINT)) + count(reordered)) // (2 * count(reordered))) AS DOUBLE) / 100
       END AS reorder_rate
FROM product_pairs
GROUP BY aisle_name
