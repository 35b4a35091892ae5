bounds AS (
    SELECT MIN(strftime(date, '%Y-%m')) AS first_month, MAX(strftime(date, '%Y-%m')) AS last_month
    FROM sales_raw WHERE date IS NOT NULL
),
months AS (
    SELECT strftime(m, '%Y-%m') AS month
    FROM bounds, unnest(generate_series(strptime(first_month || '-01', '%Y-%m-%d'),
                                        strptime(last_month || '-01', '%Y-%m-%d'),
                                        INTERVAL 1 MONTH)) AS t(m)
    WHERE first_month IS NOT NULL
),
sold AS (
    SELECT product_id, strftime(date, '%Y-%m') AS month,
           SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS sold
    FROM sales_raw WHERE date IS NOT NULL GROUP BY 1, 2
),
units AS (
    SELECT p.product_id, m.month, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
    FROM products p CROSS JOIN months m
    LEFT JOIN sold s ON s.product_id = p.product_id AND s.month = m.month
)
