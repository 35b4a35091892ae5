WITH RECURSIVE {{units}},
{{ledger}}
SELECT l.product_id, p.product_name, p.category, l.month, CAST(l.closing_stock AS BIGINT) AS closing_stock,
       CAST(120 AS BIGINT) AS reorder_level
FROM ledger l JOIN products p ON p.product_id = l.product_id
WHERE l.closing_stock < 120 AND l.month = (SELECT MAX(month) FROM ledger)
ORDER BY l.closing_stock, l.product_id
