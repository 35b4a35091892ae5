SELECT strftime(date, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_lines,
       CAST(MAX(delay) AS BIGINT) AS max_delay_days
FROM (SELECT date, date_diff('day', date, DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER))
             AS delay
      FROM sales_raw)
GROUP BY 1
