clean AS (
    SELECT DISTINCT transaction_id, date, product_id, customer_id, quantity, unit_price,
           CAST(COALESCE(discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct,
           net_revenue, unit_cost, total_cost
    FROM sales_raw
    WHERE quantity > 0
)
