WITH {{clean}},
{{monthly_report}}
SELECT * FROM monthly_report ORDER BY month NULLS FIRST
