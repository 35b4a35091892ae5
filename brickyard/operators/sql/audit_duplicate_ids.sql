SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM sales_raw GROUP BY transaction_id HAVING COUNT(*) > 1
