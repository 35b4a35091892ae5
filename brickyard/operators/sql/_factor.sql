CAST(CASE WHEN month(date) IN (3, 4, 5) THEN 1.55
          WHEN month(date) IN (10, 11) THEN 1.35
          WHEN month(date) IN (7, 8) THEN 0.65
          ELSE 1.0 END AS DOUBLE)
