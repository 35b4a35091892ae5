WITH {{clean}},
{{series}}
SELECT month, revenue,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg_3m
FROM series
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
