WITH patients AS (SELECT cancer_type, patient_id, coalesce(bool_or(vital_status = 'Dead'), false) AS dead,
                         coalesce(bool_or(vital_status = 'Alive'), false) AS alive
                  FROM specimens WHERE cancer_type IS NOT NULL GROUP BY ALL),
counts AS (SELECT cancer_type, count(*) AS patients, count(*) FILTER (WHERE dead) AS dead,
                  count(*) FILTER (WHERE alive AND NOT dead) AS alive FROM patients GROUP BY cancer_type),
shares AS (SELECT *, patients / sum(patients) OVER () AS prevalence,
                  CASE WHEN dead + alive > 0 THEN dead / (dead + alive) END AS mortality FROM counts)
SELECT cancer_type, (SELECT min(cancer_type_full) FROM cohorts c WHERE c.cancer_type = s.cancer_type) AS cancer_type_full,
       patients, dead, alive, prevalence, mortality,
       row_number() OVER (ORDER BY prevalence DESC, cancer_type)::INTEGER AS prevalence_rank,
       row_number() OVER (ORDER BY mortality DESC NULLS LAST, cancer_type)::INTEGER AS mortality_rank
FROM shares s
