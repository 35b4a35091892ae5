WITH {{costs}}
SELECT supplier_id, product_id, valid_from, valid_to, unit_cost FROM costs
