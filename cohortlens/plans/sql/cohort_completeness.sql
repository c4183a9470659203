WITH long AS (
  SELECT cancer_type, unnest(items, recursive := true) FROM (
    SELECT cancer_type,
      [ {'field': 'sample_id', 'present': sample_id IS NOT NULL},
        {'field': 'patient_id', 'present': patient_id IS NOT NULL},
        {'field': 'gender', 'present': gender IS NOT NULL},
        {'field': 'race', 'present': race IS NOT NULL},
        {'field': 'age_at_diagnosis', 'present': age_at_diagnosis IS NOT NULL},
        {'field': 'age_at_initial_pathologic_diagnosis', 'present': age_at_initial_pathologic_diagnosis IS NOT NULL},
        {'field': 'vital_status', 'present': vital_status IS NOT NULL},
        {'field': 'days_to_death', 'present': days_to_death IS NOT NULL},
        {'field': 'days_to_last_followup', 'present': days_to_last_followup IS NOT NULL},
        {'field': 'pathologic_stage', 'present': pathologic_stage IS NOT NULL},
        {'field': 'tumor_grade', 'present': tumor_grade IS NOT NULL},
        {'field': 'platelet_count', 'present': platelet_count IS NOT NULL},
        {'field': 'ecog_score', 'present': ecog_score IS NOT NULL},
        {'field': 'tobacco_smoking_age_started', 'present': tobacco_smoking_age_started IS NOT NULL},
        {'field': 'form_completion_date', 'present': form_completion_date IS NOT NULL} ] AS items
    FROM specimens WHERE cancer_type IS NOT NULL))
SELECT l.cancer_type, c.cancer_type_full, l.field, count(*)::BIGINT AS n_rows,
       avg(CASE WHEN l.present THEN 1.0 ELSE 0.0 END) AS frac_non_null
FROM long l LEFT JOIN cohorts c ON l.cancer_type = c.cancer_type
GROUP BY l.cancer_type, c.cancer_type_full, l.field
