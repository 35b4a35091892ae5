WITH {{clean}}
SELECT c.city, strftime(s.date, '%Y-%m') AS month, CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue
FROM clean s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY 1, 2
