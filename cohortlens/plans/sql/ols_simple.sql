WITH m AS (SELECT count(*) AS n, avg(med_inc) AS mx, avg(med_house_value) AS my,
                  var_pop(med_inc) AS vx, covar_pop(med_inc, med_house_value) AS cxy FROM districts),
fit AS (SELECT n, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM m),
line AS (SELECT n, slope, my - slope * mx AS intercept, my FROM fit),
ss AS (SELECT sum(power(d.med_house_value - (l.intercept + l.slope * d.med_inc), 2)) AS ss_res,
              sum(power(d.med_house_value - l.my, 2)) AS ss_tot FROM districts d, line l)
SELECT l.n::BIGINT AS n, l.slope, l.intercept, CASE WHEN ss_tot > 0 THEN 1 - ss_res / ss_tot ELSE 0.0 END AS r2
FROM line l, ss
