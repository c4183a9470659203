WITH long AS (SELECT 'med_inc' AS feature, med_inc AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'house_age' AS feature, house_age AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'ave_rooms' AS feature, ave_rooms AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'ave_bedrms' AS feature, ave_bedrms AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'population' AS feature, population AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'ave_occup' AS feature, ave_occup AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'latitude' AS feature, latitude AS x, med_house_value AS y FROM districts
UNION ALL
SELECT 'longitude' AS feature, longitude AS x, med_house_value AS y FROM districts),
m AS (SELECT feature, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, covar_pop(x, y) AS cxy FROM long GROUP BY feature),
fit AS (SELECT feature, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM m),
line AS (SELECT feature, slope, my - slope * mx AS intercept, my FROM fit),
ss AS (SELECT l.feature, sum(power(d.y - (l.intercept + l.slope * d.x), 2)) AS ss_res, sum(power(d.y - l.my, 2)) AS ss_tot
       FROM long d JOIN line l ON d.feature = l.feature GROUP BY l.feature),
scored AS (SELECT l.feature, l.slope, l.intercept, CASE WHEN ss_tot > 0 THEN 1 - ss_res / ss_tot ELSE 0.0 END AS r2
           FROM line l JOIN ss ON l.feature = ss.feature)
SELECT feature, slope, intercept, r2, (row_number() OVER (ORDER BY r2 DESC, feature))::INTEGER AS rank FROM scored
