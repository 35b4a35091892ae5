WITH sized AS (
    SELECT feed_id, category, received_at, items, COALESCE(len(items), 0) AS n FROM catalog_feed
),
based AS (
    SELECT *, COALESCE(SUM(n) OVER (ORDER BY received_at, feed_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
    FROM sized
),
items AS (
    SELECT base, category, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM based WHERE n > 0
)
SELECT printf('P%06d', CAST(base + pos AS BIGINT)) AS product_id, item.item_name AS product_name, category,
       item.unit_cost AS unit_cost, item.unit_price AS unit_price
FROM items
