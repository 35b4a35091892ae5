SELECT CAST(COUNT(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS bad_quantity_rows FROM sales_raw
