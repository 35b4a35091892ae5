WITH {{clean}},
{{product_series}}
SELECT g AS product_id, month, revenue,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg_3m
FROM gseries
WINDOW w AS (PARTITION BY g ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
