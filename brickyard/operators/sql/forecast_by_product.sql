WITH {{clean}},
{{product_series}},
{{grouped_fit}}
SELECT g AS product_id, month, forecast_revenue FROM gforecast
