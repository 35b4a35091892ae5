SELECT s.transaction_id, s.date, s.product_id, s.customer_id, s.quantity, p.unit_price, s.discount_pct,
       CAST(ROUND(p.unit_price * CAST(s.quantity AS DECIMAL(20,0)) * (100 - s.discount_pct) * 0.01, 2)
            AS DECIMAL(18,2)) AS net_revenue,
       p.unit_cost,
       CAST(ROUND(p.unit_cost * CAST(s.quantity AS DECIMAL(20,0)), 2) AS DECIMAL(18,2)) AS total_cost
FROM sales_raw s JOIN products p ON p.product_id = s.product_id
