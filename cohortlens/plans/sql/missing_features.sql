WITH first5 AS (SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS ord
  FROM (SELECT DISTINCT feature FROM expression_values ORDER BY feature LIMIT 5)),
asked AS (
  SELECT feature, ord FROM first5
  UNION ALL SELECT 'NOSUCH1', 5
  UNION ALL SELECT lower(feature), 6 FROM first5 WHERE ord = 0),
firsts AS (SELECT feature, min(ord)::INTEGER AS ord FROM asked GROUP BY feature)
SELECT feature, ord FROM firsts
WHERE feature NOT IN (SELECT DISTINCT feature FROM expression_values)
