WITH days AS (SELECT cancer_type, patient_id, vital_status,
                     CASE WHEN regexp_full_match(trim(days_to_death), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(trim(days_to_death) AS DOUBLE) END AS death,
                     CASE WHEN regexp_full_match(trim(days_to_last_followup), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(trim(days_to_last_followup) AS DOUBLE) END AS seen
              FROM specimens WHERE cancer_type IS NOT NULL),
patients AS (SELECT cancer_type, patient_id, min(death) FILTER (WHERE death >= 0) AS death,
                    max(seen) FILTER (WHERE seen >= 0) AS seen, coalesce(bool_or(vital_status = 'Dead'), false) AS dead
             FROM days GROUP BY ALL),
known AS (SELECT cancer_type, coalesce(death, seen) AS day, death IS NOT NULL AS died FROM patients
          WHERE death IS NOT NULL OR (seen IS NOT NULL AND NOT dead)),
deaths AS (SELECT cancer_type, day, count(*) AS deaths FROM known WHERE died GROUP BY ALL),
risks AS (SELECT *, (SELECT count(*) FROM known k WHERE k.cancer_type = d.cancer_type AND k.day >= d.day) AS at_risk
          FROM deaths d)
SELECT cancer_type, day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY cancer_type ORDER BY day) AS survival
FROM risks
