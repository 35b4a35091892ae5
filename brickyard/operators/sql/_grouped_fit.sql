gindexed AS (
    SELECT g, month, revenue, ROW_NUMBER() OVER (PARTITION BY g ORDER BY month) - 1 AS x FROM gseries
),
gfit AS (
    SELECT g, n, last_month,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS intercept,
           NULLIF(n * sxx - sx * sx, 0) AS den, sy * sxx - sx * sxy AS start, n * sxy - sx * sy AS step
    FROM (SELECT g, CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(x) AS HUGEINT) AS sx,
                 CAST(SUM(revenue) AS HUGEINT) AS sy, CAST(SUM(x * x) AS HUGEINT) AS sxx,
                 SUM(CAST(x AS HUGEINT) * revenue) AS sxy, MAX(month) AS last_month
          FROM gindexed GROUP BY g)
),
gforecast AS (
    SELECT g, strftime(strptime(last_month || '-01', '%Y-%m-%d') + to_months(h), '%Y-%m') AS month,
           {{half_even}} AS forecast_revenue
    FROM (SELECT *, start + step * (n - 1 + h) AS num FROM gfit, (VALUES (1), (2), (3)) AS steps(h))
)
