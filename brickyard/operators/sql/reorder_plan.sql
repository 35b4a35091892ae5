WITH {{reorders}}
SELECT product_id, product_name, closing_stock, reorder_level, forecast_demand,
       reorder_level + forecast_demand - closing_stock AS order_quantity,
       (reorder_level + forecast_demand - closing_stock) * unit_cost AS order_cost
FROM plan WHERE reorder_level + forecast_demand - closing_stock > 0
