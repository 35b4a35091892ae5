WITH {{units}}
SELECT product_id, month, sold FROM units
