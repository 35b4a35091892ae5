WITH {{clean}}
SELECT s.product_id, strftime(s.date, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(s.quantity) AS BIGINT) AS units,
       CAST(SUM((p.unit_price - s.unit_price) * s.quantity) AS DECIMAL(38,2)) AS price_gap
FROM clean s JOIN products p ON p.product_id = s.product_id
WHERE s.unit_price <> p.unit_price
GROUP BY 1, 2
