WITH vals AS (
SELECT 'mean_radius' AS grp, mean_radius AS v FROM biopsies
UNION ALL
SELECT 'mean_texture' AS grp, mean_texture AS v FROM biopsies
UNION ALL
SELECT 'mean_perimeter' AS grp, mean_perimeter AS v FROM biopsies
UNION ALL
SELECT 'mean_area' AS grp, mean_area AS v FROM biopsies
UNION ALL
SELECT 'mean_smoothness' AS grp, mean_smoothness AS v FROM biopsies
UNION ALL
SELECT 'mean_compactness' AS grp, mean_compactness AS v FROM biopsies
UNION ALL
SELECT 'mean_concavity' AS grp, mean_concavity AS v FROM biopsies
UNION ALL
SELECT 'mean_concave_points' AS grp, mean_concave_points AS v FROM biopsies
UNION ALL
SELECT 'mean_symmetry' AS grp, mean_symmetry AS v FROM biopsies
UNION ALL
SELECT 'mean_fractal_dimension' AS grp, mean_fractal_dimension AS v FROM biopsies
),
stats AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY grp),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM stats),
box AS (SELECT f.grp, f.n::BIGINT AS n, f.q1, f.median, f.q3,
           least(f.q1, coalesce(min(v.v) FILTER (WHERE v.v >= f.lo), f.q1)) AS whisker_low,
           greatest(f.q3, coalesce(max(v.v) FILTER (WHERE v.v <= f.hi), f.q3)) AS whisker_high
        FROM fences f JOIN vals v ON f.grp = v.grp GROUP BY f.grp, f.n, f.q1, f.median, f.q3, f.lo, f.hi)
SELECT b.grp AS "column", b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high,
  (SELECT count(*) FROM vals v WHERE v.grp = b.grp AND (v.v < b.whisker_low OR v.v > b.whisker_high))::BIGINT AS n_outliers FROM box b
