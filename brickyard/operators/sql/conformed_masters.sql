WITH stored AS (
    SELECT field, stored_value, COUNT(*) AS row_count,
           trim(regexp_replace(stored_value, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS tidy
    FROM (SELECT 'category' AS field, category AS stored_value FROM products
          UNION ALL SELECT 'customer_type', customer_type FROM customers
          UNION ALL SELECT 'city', city FROM customers)
    WHERE stored_value IS NOT NULL GROUP BY field, stored_value
),
spelled AS (SELECT field, tidy, SUM(row_count) AS held FROM stored GROUP BY field, tidy),
chosen AS (
    SELECT field, lower(tidy) AS same, tidy AS label,
           ROW_NUMBER() OVER (PARTITION BY field, lower(tidy) ORDER BY held DESC, tidy) AS place
    FROM spelled
)
SELECT s.field, s.stored_value, NULLIF(c.label, '') AS label, s.row_count
FROM stored s JOIN chosen c ON c.field = s.field AND c.same = lower(s.tidy) AND c.place = 1
