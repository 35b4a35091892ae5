WITH {{clean}}
SELECT p.category, strftime(s.date, '%Y-%m') AS month, CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue
FROM clean s JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
