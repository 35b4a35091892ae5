WITH {{clean}},
gseries AS (
    SELECT p.category AS g, strftime(s.date, '%Y-%m') AS month, CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue
    FROM clean s JOIN products p ON p.product_id = s.product_id WHERE s.date IS NOT NULL GROUP BY 1, 2
),
{{grouped_fit}}
SELECT g AS category, month, forecast_revenue FROM gforecast
