standing AS (
    SELECT supplier_id, product_id, valid_from, unit_cost FROM supplier_offers
    QUALIFY ROW_NUMBER() OVER (PARTITION BY supplier_id, product_id, valid_from ORDER BY received_at DESC, offer_id DESC) = 1
),
ended AS (
    SELECT *, LEAD(valid_from) OVER (PARTITION BY supplier_id, product_id ORDER BY valid_from) AS next_from FROM standing
),
islands AS (
    SELECT *, SUM(CASE WHEN unit_cost IS NOT DISTINCT FROM before THEN 0 ELSE 1 END)
                  OVER (PARTITION BY supplier_id, product_id ORDER BY valid_from) AS island
    FROM (SELECT *, LAG(unit_cost) OVER (PARTITION BY supplier_id, product_id ORDER BY valid_from) AS before FROM ended)
),
costs AS (
    SELECT supplier_id, product_id, MIN(valid_from) AS valid_from,
           CASE WHEN COUNT(next_from) = COUNT(*) THEN CAST(MAX(next_from) - 1 AS DATE) END AS valid_to, unit_cost
    FROM islands WHERE unit_cost IS NOT NULL GROUP BY supplier_id, product_id, island, unit_cost
)
