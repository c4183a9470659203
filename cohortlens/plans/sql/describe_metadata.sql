WITH long AS (
SELECT 'sample_id' AS col, 0 AS pos, sample_id AS v FROM specimens
UNION ALL
SELECT 'cancer_type' AS col, 1 AS pos, cancer_type AS v FROM specimens
UNION ALL
SELECT 'patient_id' AS col, 2 AS pos, patient_id AS v FROM specimens
UNION ALL
SELECT 'gender' AS col, 3 AS pos, gender AS v FROM specimens
UNION ALL
SELECT 'race' AS col, 4 AS pos, race AS v FROM specimens
UNION ALL
SELECT 'age_at_diagnosis' AS col, 5 AS pos, age_at_diagnosis AS v FROM specimens
UNION ALL
SELECT 'age_at_initial_pathologic_diagnosis' AS col, 6 AS pos, age_at_initial_pathologic_diagnosis AS v FROM specimens
UNION ALL
SELECT 'vital_status' AS col, 7 AS pos, vital_status AS v FROM specimens
UNION ALL
SELECT 'days_to_death' AS col, 8 AS pos, days_to_death AS v FROM specimens
UNION ALL
SELECT 'days_to_last_followup' AS col, 9 AS pos, days_to_last_followup AS v FROM specimens
UNION ALL
SELECT 'pathologic_stage' AS col, 10 AS pos, pathologic_stage AS v FROM specimens
UNION ALL
SELECT 'tumor_grade' AS col, 11 AS pos, tumor_grade AS v FROM specimens
UNION ALL
SELECT 'platelet_count' AS col, 12 AS pos, platelet_count AS v FROM specimens
UNION ALL
SELECT 'ecog_score' AS col, 13 AS pos, ecog_score AS v FROM specimens
UNION ALL
SELECT 'tobacco_smoking_age_started' AS col, 14 AS pos, tobacco_smoking_age_started AS v FROM specimens
UNION ALL
SELECT 'form_completion_date' AS col, 15 AS pos, form_completion_date AS v FROM specimens
), names AS (SELECT DISTINCT col FROM long),
counts AS (SELECT col, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY col, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY c DESC, v) AS rn FROM counts),
summ AS (SELECT col, sum(c) AS cnt, count(*) AS uniq FROM counts GROUP BY col)
SELECT n.col AS "column", coalesce(s.cnt, 0)::BIGINT AS count, coalesce(s.uniq, 0)::BIGINT AS "unique", r.v AS top, r.c::BIGINT AS freq
FROM names n LEFT JOIN summ s ON n.col = s.col LEFT JOIN ranked r ON n.col = r.col AND r.rn = 1
