SELECT cancer_type, gender, count(*)::BIGINT AS count,
       (row_number() OVER (PARTITION BY cancer_type ORDER BY count(*) DESC, gender))::INTEGER AS rank
FROM specimens WHERE cancer_type IS NOT NULL AND gender IS NOT NULL
GROUP BY cancer_type, gender
