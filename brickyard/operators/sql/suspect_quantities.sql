WITH {{clean}},
usual AS (
    SELECT product_id, QUANTILE_DISC(quantity, 0.25) AS lower_quartile, QUANTILE_DISC(quantity, 0.75) AS upper_quartile
    FROM clean GROUP BY product_id
)
SELECT transaction_id, date, product_id, customer_id, quantity, net_revenue, lower_quartile, upper_quartile
FROM clean JOIN usual USING (product_id)
WHERE quantity > upper_quartile + 3 * (upper_quartile - lower_quartile)
