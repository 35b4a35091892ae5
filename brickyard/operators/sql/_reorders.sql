{{snapshots}},
placed AS (
    SELECT product_id, month, sold, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY month) - 1 AS x FROM snap
),
sums AS (
    SELECT product_id, COUNT(*) AS n, SUM(x) AS sx, SUM(sold) AS sy, SUM(x * x) AS sxx, SUM(x * sold) AS sxy
    FROM placed GROUP BY product_id
),
lines AS (
    SELECT product_id, CASE WHEN n = 1 THEN 1 ELSE n * sxx - sx * sx END AS den,
           CASE WHEN n = 1 THEN 3 * sy ELSE 3 * (sy * sxx - sx * sxy) + (n * sxy - sx * sy) * (3 * n + 3) END AS num
    FROM sums
),
plan AS (
    SELECT s.product_id, p.product_name, s.closing_stock, COALESCE(s.reorder_level, 120) AS reorder_level,
           GREATEST(0, {{half_even}}) AS forecast_demand, p.unit_cost
    FROM snap s JOIN products p ON p.product_id = s.product_id JOIN lines l ON l.product_id = s.product_id
    WHERE s.month = (SELECT MAX(month) FROM inventory)
)
