WITH {{clean}},
gseries AS (
    SELECT p.category AS g, strftime(s.date, '%Y-%m') AS month, CAST(ROUND(SUM(s.net_revenue), 0) AS BIGINT) AS revenue
    FROM clean s JOIN products p ON p.product_id = s.product_id WHERE s.date IS NOT NULL GROUP BY 1, 2
),
{{grouped_fit}}
SELECT i.g AS category, i.month, i.revenue, CAST(strptime(i.month || '-01', '%Y-%m-%d') AS DATE) AS month_dt,
       CASE WHEN COUNT(*) OVER w = 3 THEN AVG(i.revenue) OVER w END AS moving_avg_3m,
       f.intercept + f.slope * CAST(i.x AS DOUBLE) AS trend_line
FROM gindexed i JOIN gfit f ON f.g IS NOT DISTINCT FROM i.g
WINDOW w AS (PARTITION BY i.g ORDER BY i.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
