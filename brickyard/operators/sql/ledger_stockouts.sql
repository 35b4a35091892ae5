WITH RECURSIVE {{units}},
{{ledger}}
SELECT product_id, month, CAST(opening_stock AS BIGINT) AS opening_stock, CAST(procured AS BIGINT) AS procured,
       CAST(sold AS BIGINT) AS sold, CAST(sold - opening_stock - procured AS BIGINT) AS lost_units
FROM ledger WHERE opening_stock + procured - sold < 0
