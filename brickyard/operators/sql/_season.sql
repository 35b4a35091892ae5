CASE WHEN month(date) IN (3, 4, 5) THEN 'renovation'
     WHEN month(date) IN (10, 11) THEN 'festive'
     WHEN month(date) IN (7, 8) THEN 'monsoon'
     ELSE 'regular' END
