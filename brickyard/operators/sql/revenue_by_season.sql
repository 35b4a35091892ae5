WITH {{clean}}
SELECT {{season}} AS season, {{factor}} AS factor,
       CAST(ROUND(SUM(net_revenue), 0) AS BIGINT) AS revenue,
       CAST(COUNT(DISTINCT strftime(date, '%Y-%m')) AS BIGINT) AS months
FROM clean WHERE date IS NOT NULL
GROUP BY 1, 2
