WITH entries AS (
    SELECT category, received_at, feed_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM catalog_feed WHERE len(items) > 0
),
costed AS (
    SELECT category, item.item_name AS item_name, item.unit_cost AS cost, received_at, feed_id, pos
    FROM entries WHERE item.item_name IS NOT NULL AND item.unit_cost IS NOT NULL
)
SELECT category, item_name, CAST(COUNT(*) AS BIGINT) AS entries,
       arg_min(cost, (received_at, feed_id, pos)) AS first_cost,
       arg_max(cost, (received_at, feed_id, pos)) AS latest_cost,
       MIN(cost) AS min_cost, MAX(cost) AS max_cost,
       arg_max(cost, (received_at, feed_id, pos)) - arg_min(cost, (received_at, feed_id, pos)) AS cost_change
FROM costed
GROUP BY 1, 2
