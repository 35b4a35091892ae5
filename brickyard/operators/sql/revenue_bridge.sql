WITH {{clean}},
sold AS (
    SELECT product_id, category, CAST(date_trunc('month', date) AS DATE) AS m, SUM(quantity) AS q, SUM(net_revenue) AS r
    FROM clean JOIN products USING (product_id) WHERE date IS NOT NULL GROUP BY 1, 2, 3
),
effects AS (
    SELECT COALESCE(a.category, b.category) AS category, COALESCE(a.m, CAST(b.m + INTERVAL 1 YEAR AS DATE)) AS m,
           a.r AS r, b.r AS r0, CAST((a.q - b.q) * CAST(b.r * 100 AS HUGEINT) AS HUGEINT) AS top, CAST(b.q AS HUGEINT) AS q0
    FROM sold a FULL JOIN sold b ON a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 YEAR
),
rounded AS (
    SELECT *, CAST(SIGN(top) * ((2 * ABS(top) + q0) // (2 * q0)) AS DECIMAL(30,0)) * 0.01 AS volume FROM effects
    WHERE m BETWEEN (SELECT MIN(m) + INTERVAL 1 YEAR FROM sold) AND (SELECT MAX(m) FROM sold)
)
SELECT strftime(m, '%Y-%m'), category, COALESCE(SUM(r0), 0), COALESCE(SUM(r), 0), COALESCE(SUM(volume), 0),
       COALESCE(SUM(r - r0 - volume), 0), COALESCE(SUM(r) FILTER (r0 IS NULL), 0), COALESCE(-SUM(r0) FILTER (r IS NULL), 0)
FROM rounded GROUP BY 1, 2
