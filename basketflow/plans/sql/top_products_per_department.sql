counted AS (SELECT department_name, product_name, count(*) AS lines FROM product_pairs GROUP BY department_name, product_name),
ranked AS (
    SELECT department_name,
           CAST(row_number() OVER (PARTITION BY department_name ORDER BY lines DESC, product_name ASC) AS INTEGER) AS rank,
           product_name, lines
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 5
