WITH cells AS (
  SELECT sample_id, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, run_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id, feature ORDER BY loaded_at DESC, run_id DESC) AS rn
        FROM expression_values) WHERE rn = 1
)
SELECT sample_id, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM cells GROUP BY sample_id
