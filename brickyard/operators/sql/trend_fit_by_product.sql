WITH {{clean}},
{{product_series}},
{{grouped_fit}}
SELECT g AS product_id, slope, intercept, CAST(n AS BIGINT) AS n, last_month FROM gfit
