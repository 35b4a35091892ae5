WITH {{clean}}, {{costs}},
lines AS (
    SELECT s.product_id, s.quantity, s.total_cost,
           (SELECT MIN(c.unit_cost) FROM costs c WHERE c.product_id = s.product_id AND c.valid_from <= s.date
              AND COALESCE(c.valid_to, DATE '9999-12-31') >= s.date) AS best
    FROM clean s WHERE s.date IS NOT NULL AND s.product_id IN (SELECT product_id FROM products)
)
SELECT product_id, COUNT(*), COUNT(best), COALESCE(SUM(total_cost) FILTER (best IS NOT NULL), 0),
       COALESCE(SUM(quantity * best), 0), COALESCE(SUM(total_cost - quantity * best), 0)
FROM lines GROUP BY product_id
