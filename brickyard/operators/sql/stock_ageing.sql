WITH RECURSIVE {{units}},
{{ledger}},
lots AS (
    SELECT product_id, month, GREATEST(procured, 0) AS units FROM ledger
    UNION ALL SELECT product_id, 'opening', 1000000000000 FROM ledger WHERE step = 1
),
aged AS (
    SELECT l.product_id, l.month, l.units, e.closing_stock AS stock, e.month AS latest,
           COALESCE(SUM(l.units) OVER (PARTITION BY l.product_id ORDER BY CASE WHEN l.month = 'opening' THEN '' ELSE l.month END DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
    FROM lots l JOIN ledger e ON e.product_id = l.product_id AND e.month = (SELECT MAX(month) FROM ledger)
)
SELECT product_id, month AS received_month, CAST(LEAST(units, stock - newer) AS BIGINT) AS units,
       CASE WHEN month <> 'opening' THEN date_diff('month', strptime(month || '-01', '%Y-%m-%d'),
                                                   strptime(latest || '-01', '%Y-%m-%d')) END AS months_old,
       CAST(LEAST(units, stock - newer) AS BIGINT) * unit_cost AS stock_value
FROM aged JOIN products USING (product_id) WHERE LEAST(units, stock - newer) > 0
