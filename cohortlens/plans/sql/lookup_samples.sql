WITH ids AS (SELECT sample_id, (row_number() OVER (ORDER BY sample_id) - 1) AS ord
             FROM (SELECT DISTINCT sample_id FROM expression_values)),
keys AS (SELECT sample_id, ord FROM ids
         UNION ALL SELECT sample_id, (SELECT count(*) FROM ids) FROM ids WHERE ord = 0)
SELECT k.ord::INTEGER AS ord, k.sample_id, s.cancer_type, s.gender, s.age_at_diagnosis
FROM keys k JOIN specimens s ON k.sample_id = s.sample_id
