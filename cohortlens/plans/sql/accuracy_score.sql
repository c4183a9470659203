SELECT count(*)::BIGINT AS n,
       count(*) FILTER (WHERE diagnosis = CASE WHEN mean_radius < 14.0 THEN 1 ELSE 0 END)::BIGINT AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE diagnosis = CASE WHEN mean_radius < 14.0 THEN 1 ELSE 0 END))::DOUBLE / count(*) END AS accuracy
FROM biopsies
