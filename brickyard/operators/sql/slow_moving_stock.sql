WITH {{snapshots}},
latest AS (SELECT MAX(month) AS month FROM inventory),
recent AS (
    SELECT product_id, SUM(sold) AS sold_3m FROM snap
    WHERE strptime(month || '-01', '%Y-%m-%d')
          > (SELECT strptime(month || '-01', '%Y-%m-%d') - INTERVAL 3 MONTH FROM latest)
    GROUP BY product_id
)
SELECT s.product_id, p.product_name, p.category, s.closing_stock, CAST(r.sold_3m AS BIGINT) AS sold_3m,
       CASE WHEN r.sold_3m <> 0 THEN CAST(3 * s.closing_stock AS DOUBLE) / r.sold_3m END AS months_of_cover,
       s.closing_stock * p.unit_cost AS stock_value
FROM snap s JOIN products p ON p.product_id = s.product_id JOIN recent r ON r.product_id = s.product_id
WHERE s.month = (SELECT month FROM latest) AND s.closing_stock > 0
