snap AS (
    SELECT DISTINCT i.product_id, i.month, i.opening_stock, i.procured, i.sold, i.closing_stock,
           i.reorder_level, i.snapshot_at
    FROM inventory i
    JOIN (SELECT product_id, month, MAX(snapshot_at) AS latest FROM inventory GROUP BY 1, 2) m
      ON m.product_id = i.product_id AND m.month = i.month AND m.latest = i.snapshot_at
)
