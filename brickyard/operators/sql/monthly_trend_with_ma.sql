WITH {{clean}},
{{series}}
SELECT i.month, i.revenue, CAST(strptime(i.month || '-01', '%Y-%m-%d') AS DATE) AS month_dt,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(i.revenue) OVER w END AS moving_avg_3m,
       f.intercept + f.slope * CAST(i.x AS DOUBLE) AS trend_line
FROM indexed i CROSS JOIN fit f
WINDOW w AS (ORDER BY i.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
