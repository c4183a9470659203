WITH texts AS (FROM specimens UNPIVOT INCLUDE NULLS (text FOR "column" IN (
                 age_at_diagnosis, age_at_initial_pathologic_diagnosis, days_to_death, days_to_last_followup,
                 platelet_count, ecog_score, tobacco_smoking_age_started))),
numbers AS (SELECT "column", CASE WHEN regexp_full_match(trim(text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  THEN TRY_CAST(trim(text) AS DOUBLE) END AS v FROM texts)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM numbers GROUP BY "column"
