WITH RECURSIVE {{units}},
{{ledger}},
{{snapshots}}
SELECT COALESCE(l.product_id, s.product_id) AS product_id, COALESCE(l.month, s.month) AS month,
       CAST(l.closing_stock AS BIGINT) AS ledger_closing_stock, s.closing_stock AS snapshot_closing_stock,
       CAST(s.closing_stock - l.closing_stock AS BIGINT) AS difference
FROM ledger l FULL OUTER JOIN snap s ON s.product_id = l.product_id AND s.month = l.month
