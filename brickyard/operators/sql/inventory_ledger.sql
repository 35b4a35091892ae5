WITH RECURSIVE {{units}},
{{ledger}}
SELECT product_id, month, CAST(opening_stock AS BIGINT) AS opening_stock, CAST(procured AS BIGINT) AS procured,
       CAST(sold AS BIGINT) AS sold, CAST(closing_stock AS BIGINT) AS closing_stock,
       CAST(120 AS BIGINT) AS reorder_level
FROM ledger
