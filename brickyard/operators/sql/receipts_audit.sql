SELECT strftime(r.received_date, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS receipts,
       CAST(SUM(COALESCE(r.quantity, 0)) AS BIGINT) AS units,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id))
            AS BIGINT) AS unknown_product_receipts,
       CAST(COUNT(*) FILTER (WHERE r.quantity IS NULL) AS BIGINT) AS null_quantity_receipts
FROM receipts r
GROUP BY 1
