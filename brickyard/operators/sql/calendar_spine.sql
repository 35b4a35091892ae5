SELECT CAST(d AS DATE) AS date, strftime(d, '%Y-%m') AS month,
       CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(date_diff('day', first_date, CAST(d AS DATE)) AS BIGINT) AS day_index
FROM (SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM sales_raw) b,
     unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE first_date IS NOT NULL
