SELECT sample_id, age_at_diagnosis AS raw, CASE WHEN regexp_full_match(trim(age_at_diagnosis), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(age_at_diagnosis) AS DOUBLE) WHEN regexp_full_match(lower(trim(age_at_diagnosis)), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(trim(age_at_diagnosis), '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS value FROM specimens
