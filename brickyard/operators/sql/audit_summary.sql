SELECT
    (SELECT CAST(COUNT(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM sales_raw) AS bad_quantity_rows,
    (SELECT CAST(COUNT(*) FILTER (WHERE discount_pct IS NULL) AS BIGINT) FROM sales_raw) AS missing_discount_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT transaction_id FROM sales_raw
                                           GROUP BY transaction_id HAVING COUNT(*) > 1)) AS duplicate_transaction_ids
