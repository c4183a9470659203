WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
),
cohort AS (SELECT DISTINCT sample_id FROM specimens WHERE cancer_type = 'VLX'),
missing AS (SELECT count(*) AS n FROM cohort WHERE sample_id NOT IN (SELECT sample_id FROM cells))
SELECT c.sample_id, c.feature, c.value, (SELECT n FROM missing)::BIGINT AS n_missing_samples
FROM cells c WHERE c.sample_id IN (SELECT sample_id FROM cohort)
