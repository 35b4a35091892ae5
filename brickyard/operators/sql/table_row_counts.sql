SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'customers', CAST(COUNT(*) AS BIGINT) FROM customers
UNION ALL SELECT 'sales_raw', CAST(COUNT(*) AS BIGINT) FROM sales_raw
UNION ALL SELECT 'inventory', CAST(COUNT(*) AS BIGINT) FROM inventory
UNION ALL SELECT 'receipts', CAST(COUNT(*) AS BIGINT) FROM receipts
UNION ALL SELECT 'opening_counts', CAST(COUNT(*) AS BIGINT) FROM opening_counts
UNION ALL SELECT 'catalog_feed', CAST(COUNT(*) AS BIGINT) FROM catalog_feed
