WITH {{clean}},
sold AS (
    SELECT p.product_id, CAST(COALESCE(SUM(c.net_revenue), 0) AS DECIMAL(28, 2)) AS revenue
    FROM products p LEFT JOIN clean c ON c.product_id = p.product_id GROUP BY p.product_id
),
ranked AS (
    SELECT product_id, revenue, ROW_NUMBER() OVER w AS revenue_rank, SUM(revenue) OVER w AS upto,
           SUM(revenue) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN total <> 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
