SELECT DISTINCT sample_id, 'specimens' AS missing_from, NULL::VARCHAR AS cancer_type
FROM expression_values WHERE sample_id NOT IN (SELECT sample_id FROM specimens WHERE sample_id IS NOT NULL)
UNION ALL
SELECT sample_id, 'expression_values', min(cancer_type)
FROM specimens WHERE sample_id NOT IN (SELECT sample_id FROM expression_values WHERE sample_id IS NOT NULL)
GROUP BY sample_id
