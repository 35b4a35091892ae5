WITH {{clean}},
used AS (
    SELECT customer_id, CAST(date_trunc('month', date) AS DATE) AS m, net_revenue
    FROM clean WHERE date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
),
firsts AS (SELECT customer_id, MIN(m) AS f FROM used GROUP BY 1),
sizes AS (SELECT f, COUNT(*) AS customers FROM firsts GROUP BY 1),
grid AS (
    SELECT f, customers, CAST(m AS DATE) AS m
    FROM (SELECT *, unnest(generate_series(f, (SELECT MAX(m) FROM used), INTERVAL 1 MONTH)) AS m FROM sizes)
),
seen AS (
    SELECT f, m, COUNT(DISTINCT customer_id) AS active, SUM(net_revenue) AS revenue
    FROM used JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(f, '%Y-%m'), strftime(m, '%Y-%m'), date_diff('month', f, m), customers, COALESCE(active, 0),
       COALESCE(active, 0) / customers, COALESCE(revenue, 0)
FROM grid LEFT JOIN seen USING (f, m)
