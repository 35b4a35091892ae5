WITH {{clean}},
{{series}}
SELECT slope, intercept, CAST(n AS BIGINT) AS n, last_month FROM fit
