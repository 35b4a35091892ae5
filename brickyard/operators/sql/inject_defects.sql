WITH {{clean}},
bucketed AS (
    SELECT *, TRY_CAST(regexp_replace(transaction_id, '[^0-9]', '', 'g') AS HUGEINT) % 1000 AS h FROM clean
),
altered AS (
    SELECT transaction_id, date, product_id, customer_id,
           CASE WHEN h < 5 THEN -1 ELSE quantity END AS quantity, unit_price,
           CASE WHEN h >= 5 AND h < 10 THEN NULL ELSE discount_pct END AS discount_pct,
           net_revenue, unit_cost, total_cost, h
    FROM bucketed
)
SELECT transaction_id, date, product_id, customer_id, quantity, unit_price, discount_pct,
       net_revenue, unit_cost, total_cost FROM altered
UNION ALL
SELECT transaction_id, date, product_id, customer_id, quantity, unit_price, discount_pct,
       net_revenue, unit_cost, total_cost FROM altered WHERE h IN (0, 5, 500)
