SELECT sample_id, CASE WHEN cancer_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE cancer_type END AS cancer_type, CASE WHEN patient_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE patient_id END AS patient_id, CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE gender END AS gender, CASE WHEN race IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE race END AS race,
  CASE WHEN regexp_full_match(trim(age_at_diagnosis), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(age_at_diagnosis) AS DOUBLE) WHEN regexp_full_match(lower(trim(age_at_diagnosis)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(age_at_diagnosis), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS age_at_diagnosis,
  CASE WHEN regexp_full_match(trim(age_at_initial_pathologic_diagnosis), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(age_at_initial_pathologic_diagnosis) AS DOUBLE) WHEN regexp_full_match(lower(trim(age_at_initial_pathologic_diagnosis)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(age_at_initial_pathologic_diagnosis), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS age_at_initial_pathologic_diagnosis,
  CASE WHEN vital_status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE vital_status END AS vital_status,
  CASE WHEN regexp_full_match(trim(days_to_death), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(days_to_death) AS DOUBLE) WHEN regexp_full_match(lower(trim(days_to_death)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(days_to_death), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS days_to_death,
  CASE WHEN regexp_full_match(trim(days_to_last_followup), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(days_to_last_followup) AS DOUBLE) WHEN regexp_full_match(lower(trim(days_to_last_followup)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(days_to_last_followup), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS days_to_last_followup,
  CASE WHEN pathologic_stage IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE pathologic_stage END AS pathologic_stage, CASE WHEN tumor_grade IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE tumor_grade END AS tumor_grade,
  CASE WHEN regexp_full_match(trim(platelet_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(platelet_count) AS DOUBLE) WHEN regexp_full_match(lower(trim(platelet_count)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(platelet_count), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS platelet_count,
  CASE WHEN regexp_full_match(trim(ecog_score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ecog_score) AS DOUBLE) WHEN regexp_full_match(lower(trim(ecog_score)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(ecog_score), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS ecog_score,
  CASE WHEN regexp_full_match(trim(tobacco_smoking_age_started), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tobacco_smoking_age_started) AS DOUBLE) WHEN regexp_full_match(lower(trim(tobacco_smoking_age_started)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(tobacco_smoking_age_started), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS tobacco_smoking_age_started,
  CASE WHEN form_completion_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '#N/A', '<NA>') THEN NULL ELSE form_completion_date END AS form_completion_date
FROM specimens
