WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
),
wanted AS (SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS ord
  FROM (SELECT DISTINCT feature FROM expression_values ORDER BY feature LIMIT 5))
SELECT c.feature, s.gender, count(c.value)::BIGINT AS n, avg(c.value) AS mean, var_samp(c.value) AS variance,
       median(c.value) AS median
FROM cells c JOIN wanted w ON c.feature = w.feature JOIN specimens s ON s.sample_id = c.sample_id
WHERE s.cancer_type = 'VLX' AND s.gender IS NOT NULL
GROUP BY c.feature, s.gender
