WITH {{clean}},
used AS (
    SELECT strftime(s.date, '%Y-%m') AS month, p.category, c.customer_type, c.city, s.*
    FROM clean s JOIN products p ON p.product_id = s.product_id JOIN customers c ON c.customer_id = s.customer_id
)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                 CASE WHEN GROUPING(customer_type) = 0 THEN 'customer_type' END,
                 CASE WHEN GROUPING(city) = 0 THEN 'city' END) AS grouped_by,
       month, category, customer_type, city,
       SUM(net_revenue) AS revenue, SUM(net_revenue - total_cost) AS gross_margin,
       COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT customer_id) AS customers
FROM used GROUP BY CUBE (month, category, customer_type, city) HAVING COUNT(*) > 0
