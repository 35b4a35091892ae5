WITH {{clean}}
SELECT 'unknown_product' AS reason, CAST(COUNT(*) AS BIGINT) AS lines,
       COALESCE(CAST(ROUND(SUM(net_revenue), 0) AS BIGINT), 0) AS revenue
FROM clean s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
UNION ALL
SELECT 'unknown_customer', CAST(COUNT(*) AS BIGINT), COALESCE(CAST(ROUND(SUM(net_revenue), 0) AS BIGINT), 0)
FROM clean s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
