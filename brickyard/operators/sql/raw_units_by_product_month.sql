SELECT product_id, strftime(date, '%Y-%m') AS month,
       CAST(SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS sold
FROM sales_raw WHERE date IS NOT NULL
GROUP BY 1, 2
