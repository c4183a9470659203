SELECT id, diagnosis, CASE diagnosis WHEN 0 THEN 'malignant' WHEN 1 THEN 'benign'
                      ELSE error('unknown diagnosis code: ' || coalesce(diagnosis::VARCHAR, 'NULL')) END AS class_name
FROM biopsies
