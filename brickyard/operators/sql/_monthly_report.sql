monthly_report AS (
    SELECT strftime(date, '%Y-%m') AS month, CAST(ROUND(SUM(net_revenue), 0) AS BIGINT) AS revenue
    FROM clean GROUP BY 1
)
