SELECT date, {{season}} AS season, {{factor}} AS factor
FROM (SELECT DISTINCT date FROM sales_raw WHERE date IS NOT NULL)
