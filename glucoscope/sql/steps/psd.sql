-- Mean power in three bands.
SELECT subject_id, meal_ts,
       avg(p) FILTER (WHERE k BETWEEN 0 AND 4) AS psd1,
       avg(p) FILTER (WHERE k BETWEEN 5 AND 9) AS psd2,
       avg(p) FILTER (WHERE k BETWEEN 10 AND 15) AS psd3,
       list(p ORDER BY k) AS power
FROM power GROUP BY ALL
