WITH m AS (SELECT avg(med_inc) AS mx, avg(med_house_value) AS my, var_pop(med_inc) AS vx,
                  covar_pop(med_inc, med_house_value) AS cxy, min(med_inc) AS lo, max(med_inc) AS hi FROM districts),
line AS (SELECT CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my, lo, hi FROM m),
pts AS (SELECT i, CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99.0 END AS x, slope, my - slope * mx AS intercept
        FROM range(100) t(i), line)
SELECT i::INTEGER AS i, x, intercept + slope * x AS prediction FROM pts
