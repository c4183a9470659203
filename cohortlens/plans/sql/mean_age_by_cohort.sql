SELECT cancer_type, count(*)::BIGINT AS n_rows, count(age)::BIGINT AS n_age, avg(age) AS mean_age
FROM (SELECT cancer_type, CASE WHEN regexp_full_match(trim(age_at_diagnosis), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(age_at_diagnosis) AS DOUBLE) END AS age FROM specimens WHERE cancer_type IS NOT NULL)
GROUP BY cancer_type
