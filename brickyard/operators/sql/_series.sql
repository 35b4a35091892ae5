series AS (
    SELECT strftime(date, '%Y-%m') AS month, CAST(ROUND(SUM(net_revenue), 0) AS BIGINT) AS revenue
    FROM clean WHERE date IS NOT NULL GROUP BY 1
),
indexed AS (
    SELECT month, revenue, ROW_NUMBER() OVER (ORDER BY month) - 1 AS x FROM series
),
fit AS (
    SELECT n, last_month,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope,
           CASE WHEN n * sxx - sx * sx <> 0
                THEN CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS intercept,
           NULLIF(n * sxx - sx * sx, 0) AS den, sy * sxx - sx * sxy AS start, n * sxy - sx * sy AS step
    FROM (SELECT CAST(COUNT(*) AS HUGEINT) AS n, CAST(SUM(x) AS HUGEINT) AS sx,
                 CAST(SUM(revenue) AS HUGEINT) AS sy, CAST(SUM(x * x) AS HUGEINT) AS sxx,
                 SUM(CAST(x AS HUGEINT) * revenue) AS sxy, MAX(month) AS last_month
          FROM indexed)
    WHERE n > 0
)
