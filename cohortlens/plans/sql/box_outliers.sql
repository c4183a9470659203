WITH vals AS (SELECT 'ave_rooms' AS grp, id, ave_rooms AS v FROM districts UNION ALL SELECT 'ave_occup', id, ave_occup FROM districts UNION ALL SELECT 'population', id, population FROM districts),
stats AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY grp),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stats),
box AS (SELECT f.grp, f.n::BIGINT AS n, f.q1, f.median, f.q3,
           least(f.q1, coalesce(min(v.v) FILTER (WHERE v.v >= f.lo), f.q1)) AS whisker_low,
           greatest(f.q3, coalesce(max(v.v) FILTER (WHERE v.v <= f.hi), f.q3)) AS whisker_high
        FROM fences f JOIN vals v ON f.grp = v.grp GROUP BY f.grp, f.n, f.q1, f.median, f.q3, f.lo, f.hi)
SELECT v.grp AS "column", v.id, v.v AS value, CASE WHEN v.v < b.whisker_low THEN 'low' ELSE 'high' END AS side
FROM vals v JOIN box b ON v.grp = b.grp WHERE v.v < b.whisker_low OR v.v > b.whisker_high
