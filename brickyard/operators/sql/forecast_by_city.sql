WITH {{clean}},
gseries AS (
    SELECT c.city AS g, strftime(s.date, '%Y-%m') AS month, CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue
    FROM clean s JOIN customers c ON c.customer_id = s.customer_id WHERE s.date IS NOT NULL GROUP BY 1, 2
),
{{grouped_fit}}
SELECT g AS city, month, forecast_revenue FROM gforecast
