gseries AS (
    SELECT product_id AS g, strftime(date, '%Y-%m') AS month, CAST(ROUND(SUM(net_revenue), 0) AS BIGINT) AS revenue
    FROM clean WHERE date IS NOT NULL GROUP BY 1, 2
)
