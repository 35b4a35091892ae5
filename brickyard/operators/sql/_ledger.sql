procured AS (
    SELECT product_id, strftime(received_date, '%Y-%m') AS month, SUM(COALESCE(quantity, 0)) AS procured
    FROM receipts GROUP BY 1, 2
),
steps AS (
    SELECT u.product_id, u.month, u.sold, COALESCE(r.procured, 0) AS procured,
           COALESCE(o.initial_stock, 0) AS initial_stock,
           ROW_NUMBER() OVER (PARTITION BY u.product_id ORDER BY u.month) AS step
    FROM units u
    LEFT JOIN procured r ON r.product_id = u.product_id AND r.month = u.month
    LEFT JOIN opening_counts o ON o.product_id = u.product_id
),
ledger AS (
    SELECT product_id, month, step, initial_stock AS opening_stock, procured, sold,
           GREATEST(0, initial_stock + procured - sold) AS closing_stock
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.product_id, s.month, s.step, l.closing_stock, s.procured, s.sold,
           GREATEST(0, l.closing_stock + s.procured - s.sold)
    FROM ledger l JOIN steps s ON s.product_id = l.product_id AND s.step = l.step + 1
)
