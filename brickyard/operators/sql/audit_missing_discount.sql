SELECT CAST(COUNT(*) FILTER (WHERE discount_pct IS NULL) AS BIGINT) AS missing_discount_rows FROM sales_raw
