WITH {{clean}},
{{series}}
SELECT strftime(strptime(last_month || '-01', '%Y-%m-%d') + to_months(h), '%Y-%m') AS month,
       {{half_even}} AS forecast_revenue
FROM (SELECT *, start + step * (n - 1 + h) AS num FROM fit, (VALUES (1), (2), (3)) AS steps(h))
