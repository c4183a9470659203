WITH r AS (SELECT min(med_inc) AS lo, max(med_inc) AS hi FROM districts)
SELECT i::INTEGER AS i, CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99.0 END AS x FROM range(100) t(i), r
