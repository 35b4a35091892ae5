WITH {{clean}},
bucketed AS (
    SELECT *, TRY_CAST(regexp_replace(transaction_id, '[^0-9]', '', 'g') AS HUGEINT) % 1000 AS h FROM clean
),
altered AS (
    SELECT transaction_id, CASE WHEN h < 5 THEN -1 ELSE quantity END AS quantity,
           CASE WHEN h >= 5 AND h < 10 THEN NULL ELSE discount_pct END AS discount_pct, h
    FROM bucketed
),
planted AS (
    SELECT transaction_id, quantity, discount_pct FROM altered
    UNION ALL
    SELECT transaction_id, quantity, discount_pct FROM altered WHERE h IN (0, 5, 500)
)
SELECT
    (SELECT CAST(COUNT(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM planted) AS bad_quantity_rows,
    (SELECT CAST(COUNT(*) FILTER (WHERE discount_pct IS NULL) AS BIGINT) FROM planted) AS missing_discount_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT transaction_id FROM planted
                                           GROUP BY transaction_id HAVING COUNT(*) > 1)) AS duplicate_transaction_ids
