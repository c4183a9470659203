SELECT * FROM (
SELECT 0::INTEGER AS position, 'sample_id' AS name, 'string' AS type, count(sample_id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 1::INTEGER AS position, 'cancer_type' AS name, 'string' AS type, count(cancer_type)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 2::INTEGER AS position, 'patient_id' AS name, 'string' AS type, count(patient_id)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 3::INTEGER AS position, 'gender' AS name, 'string' AS type, count(gender)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 4::INTEGER AS position, 'race' AS name, 'string' AS type, count(race)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 5::INTEGER AS position, 'age_at_diagnosis' AS name, 'string' AS type, count(age_at_diagnosis)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 6::INTEGER AS position, 'age_at_initial_pathologic_diagnosis' AS name, 'string' AS type, count(age_at_initial_pathologic_diagnosis)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 7::INTEGER AS position, 'vital_status' AS name, 'string' AS type, count(vital_status)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 8::INTEGER AS position, 'days_to_death' AS name, 'string' AS type, count(days_to_death)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 9::INTEGER AS position, 'days_to_last_followup' AS name, 'string' AS type, count(days_to_last_followup)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 10::INTEGER AS position, 'pathologic_stage' AS name, 'string' AS type, count(pathologic_stage)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 11::INTEGER AS position, 'tumor_grade' AS name, 'string' AS type, count(tumor_grade)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 12::INTEGER AS position, 'platelet_count' AS name, 'string' AS type, count(platelet_count)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 13::INTEGER AS position, 'ecog_score' AS name, 'string' AS type, count(ecog_score)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 14::INTEGER AS position, 'tobacco_smoking_age_started' AS name, 'string' AS type, count(tobacco_smoking_age_started)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
UNION ALL
SELECT 15::INTEGER AS position, 'form_completion_date' AS name, 'string' AS type, count(form_completion_date)::BIGINT AS non_null, count(*)::BIGINT AS n_rows FROM specimens
)
