SELECT product_id, month, CAST(COUNT(DISTINCT snapshot_at) - 1 AS BIGINT) AS revisions,
       arg_min(sold, snapshot_at) AS first_sold, arg_max(sold, snapshot_at) AS latest_sold,
       arg_min(closing_stock, snapshot_at) AS first_closing_stock,
       arg_max(closing_stock, snapshot_at) AS latest_closing_stock
FROM inventory
GROUP BY 1, 2
HAVING COUNT(DISTINCT snapshot_at) > 1
