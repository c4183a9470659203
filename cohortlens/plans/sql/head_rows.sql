SELECT (row_number() OVER (ORDER BY sample_id))::INTEGER AS rank, sample_id, cancer_type, patient_id, gender,
       age_at_diagnosis
FROM specimens ORDER BY sample_id LIMIT 5
