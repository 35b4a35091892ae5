WITH {{clean}},
{{series}},
sized AS (
    SELECT month, revenue, x, COUNT(*) OVER () AS n FROM indexed
),
train AS (
    SELECT CAST(COUNT(*) AS HUGEINT) AS n, CAST(COALESCE(SUM(x), 0) AS HUGEINT) AS sx,
           CAST(COALESCE(SUM(revenue), 0) AS HUGEINT) AS sy, CAST(COALESCE(SUM(x * x), 0) AS HUGEINT) AS sxx,
           COALESCE(SUM(CAST(x AS HUGEINT) * revenue), 0) AS sxy
    FROM sized WHERE x < n - 3
),
held_out AS (
    SELECT s.month, s.revenue, NULLIF(n * sxx - sx * sx, 0) AS den, sy * sxx - sx * sxy + (n * sxy - sx * sy) * s.x AS num
    FROM (SELECT month, revenue, x FROM sized WHERE x >= n - 3) s CROSS JOIN train
),
forecast AS (
    SELECT month, revenue, {{half_even}} AS forecast_revenue FROM held_out
)
SELECT month, revenue, forecast_revenue, revenue - forecast_revenue AS error FROM forecast
