WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
),
wanted AS (SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS ord
  FROM (SELECT DISTINCT feature FROM expression_values ORDER BY feature LIMIT 5)),
samples AS (SELECT * FROM specimens WHERE cancer_type = 'VLX'
            AND sample_id IN (SELECT sample_id FROM expression_values)),
wide AS (SELECT g.sample_id, list(g.feature ORDER BY g.ord) AS features, list(c.value ORDER BY g.ord) AS "values"
         FROM (SELECT s.sample_id, w.feature, w.ord FROM samples s, wanted w) g
         LEFT JOIN cells c ON c.sample_id = g.sample_id AND c.feature = g.feature GROUP BY g.sample_id)
SELECT s.sample_id, s.patient_id, s.gender, CASE WHEN regexp_full_match(trim(s.age_at_diagnosis), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(s.age_at_diagnosis) AS DOUBLE) END AS age_at_diagnosis,
       coalesce(w.features, []::VARCHAR[]) AS features, coalesce(w."values", []::DOUBLE[]) AS "values"
FROM samples s LEFT JOIN wide w ON s.sample_id = w.sample_id
