WITH {{clean}},
{{series}}
SELECT month, 'actual' AS kind, revenue,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(revenue) OVER w END AS moving_avg_3m
FROM series
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
UNION ALL
SELECT strftime(strptime(last_month || '-01', '%Y-%m-%d') + to_months(h), '%Y-%m'), 'forecast',
       {{half_even}}, CAST(NULL AS DOUBLE)
FROM (SELECT *, start + step * (n - 1 + h) AS num FROM fit, (VALUES (1), (2), (3)) AS steps(h))
