WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
)
SELECT feature, count(value)::BIGINT AS n, avg(value) AS mean FROM cells GROUP BY feature
