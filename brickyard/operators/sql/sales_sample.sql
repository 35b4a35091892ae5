WITH {{clean}}
SELECT * FROM clean
ORDER BY transaction_id NULLS FIRST, date NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST,
         quantity NULLS FIRST, unit_price NULLS FIRST, discount_pct NULLS FIRST, net_revenue NULLS FIRST,
         unit_cost NULLS FIRST, total_cost NULLS FIRST
LIMIT 100
