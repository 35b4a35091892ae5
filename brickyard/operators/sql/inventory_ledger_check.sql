WITH {{snapshots}},
checked AS (
    SELECT product_id, month, opening_stock, procured, sold, closing_stock,
           LAG(month) OVER w AS prev_month, LAG(closing_stock) OVER w AS prev_closing,
           strftime(strptime(month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS expected_prev
    FROM snap WINDOW w AS (PARTITION BY product_id ORDER BY month)
)
SELECT product_id, month, 'balance' AS issue FROM checked
WHERE closing_stock <> GREATEST(0, opening_stock + procured - sold)
UNION ALL
SELECT product_id, month, 'chain' FROM checked
WHERE prev_month = expected_prev AND opening_stock <> prev_closing
UNION ALL
SELECT product_id, month, 'gap' FROM checked
WHERE prev_month IS NOT NULL AND prev_month <> expected_prev
