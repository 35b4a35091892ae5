top_count AS (
    SELECT LEAST(10, COUNT(DISTINCT s.product_id)) AS n
    FROM clean s JOIN products p ON p.product_id = s.product_id
),
month_count AS (
    SELECT COUNT(*) AS n FROM monthly_report WHERE month IS NOT NULL
)
