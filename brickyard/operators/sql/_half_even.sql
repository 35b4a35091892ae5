CAST((num - (num % den + den) % den) // den
            + CASE WHEN 2 * ((num % den + den) % den) > den
                     OR (2 * ((num % den + den) % den) = den AND ((num - (num % den + den) % den) // den) % 2 <> 0)
                   THEN 1 ELSE 0 END AS BIGINT)
