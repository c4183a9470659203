WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
),
wanted AS (SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS ord
  FROM (SELECT DISTINCT feature FROM expression_values ORDER BY feature LIMIT 5)),
measured AS (SELECT DISTINCT c.sample_id FROM cells c JOIN wanted w ON c.feature = w.feature),
wide AS (SELECT g.sample_id, list(g.feature ORDER BY g.ord) AS features, list(c.value ORDER BY g.ord) AS "values"
         FROM (SELECT m.sample_id, w.feature, w.ord FROM measured m, wanted w) g
         LEFT JOIN cells c ON c.sample_id = g.sample_id AND c.feature = g.feature GROUP BY g.sample_id)
SELECT l.sample_id, l."values", s.cancer_type, s.gender, s.age_at_diagnosis
FROM wide l JOIN specimens s ON l.sample_id = s.sample_id
