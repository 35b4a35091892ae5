WITH {{clean}},
bought AS (
    SELECT DISTINCT c.customer_id, c.product_id
    FROM clean c SEMI JOIN products p ON p.product_id = c.product_id
    WHERE c.customer_id IN (SELECT customer_id FROM customers)
),
per_product AS (SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY product_id),
buyers AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers_both
    FROM bought a JOIN bought b ON b.customer_id = a.customer_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, customers_both, a.customers AS customers_a, b.customers AS customers_b,
       CAST(customers_both * n AS DOUBLE) / CAST(a.customers * b.customers AS DOUBLE) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b CROSS JOIN buyers
WHERE customers_both * 200 >= n AND customers_both * n > a.customers * b.customers
