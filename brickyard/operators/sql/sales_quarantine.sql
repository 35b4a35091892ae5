SELECT * EXCLUDE (place),
       CASE WHEN quantity IS NULL THEN 'missing_quantity' WHEN quantity <= 0 THEN 'bad_quantity' ELSE 'copy' END AS reason
FROM (SELECT *, ROW_NUMBER() OVER (
                    PARTITION BY transaction_id, date, product_id, customer_id, quantity, unit_price,
                                 COALESCE(discount_pct, 0), net_revenue, unit_cost, total_cost
                    ORDER BY loaded_at, discount_pct IS NULL) AS place
      FROM sales_raw)
WHERE quantity IS NULL OR quantity <= 0 OR place > 1
