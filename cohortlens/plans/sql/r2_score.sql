WITH p AS (SELECT med_house_value AS y, 0.42 * med_inc + 0.5 AS pred FROM districts),
m AS (SELECT avg(y) AS my FROM p)
SELECT count(*)::BIGINT AS n,
       CASE WHEN sum(power(y - my, 2)) = 0 THEN NULL ELSE 1 - sum(power(y - pred, 2)) / sum(power(y - my, 2)) END AS r2
FROM p, m
