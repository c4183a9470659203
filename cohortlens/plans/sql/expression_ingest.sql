WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY sample_id, feature) AS n_runs
  FROM expression_values)
SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at,
       n_runs::BIGINT AS n_runs
FROM ranked WHERE rn = 1
