WITH {{reorders}}, {{costs}},
orders AS (
    SELECT product_id, reorder_level + forecast_demand - closing_stock AS order_quantity, unit_cost AS list_cost
    FROM plan WHERE reorder_level + forecast_demand - closing_stock > 0
),
day AS (SELECT strptime(MAX(month) || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS d FROM inventory),
offered AS (
    SELECT product_id, supplier_id, unit_cost FROM costs, day
    WHERE valid_from <= d AND COALESCE(valid_to, DATE '9999-12-31') >= d
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_cost, supplier_id) = 1
)
SELECT product_id, order_quantity, supplier_id, unit_cost, order_quantity * unit_cost, order_quantity * (list_cost - unit_cost)
FROM orders LEFT JOIN offered USING (product_id)
