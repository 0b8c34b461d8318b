counted AS (SELECT user_id, product_id, count(*) AS lines FROM fact GROUP BY user_id, product_id),
ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY lines DESC, product_id ASC) AS INTEGER) AS rank,
           product_id, lines
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 3
