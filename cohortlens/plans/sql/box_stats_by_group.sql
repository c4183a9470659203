WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
),
first AS (SELECT min(feature) AS feature FROM expression_values),
vals AS (SELECT s.gender AS grp, c.value AS v FROM cells c JOIN specimens s ON c.sample_id = s.sample_id
         WHERE s.cancer_type = 'VLX' AND s.gender IS NOT NULL AND c.value IS NOT NULL
           AND c.feature = (SELECT feature FROM first)),
stats AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY grp),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stats),
box AS (SELECT f.grp, f.n::BIGINT AS n, f.q1, f.median, f.q3,
           least(f.q1, coalesce(min(v.v) FILTER (WHERE v.v >= f.lo), f.q1)) AS whisker_low,
           greatest(f.q3, coalesce(max(v.v) FILTER (WHERE v.v <= f.hi), f.q3)) AS whisker_high
        FROM fences f JOIN vals v ON f.grp = v.grp GROUP BY f.grp, f.n, f.q1, f.median, f.q3, f.lo, f.hi)
SELECT b.grp AS gender, b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high,
       (SELECT count(*) FROM vals v WHERE v.grp = b.grp AND (v.v < b.whisker_low OR v.v > b.whisker_high))::BIGINT AS n_outliers
FROM box b
