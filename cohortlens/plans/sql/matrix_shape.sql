SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sample_id, feature FROM expression_values))::BIGINT AS n_cells,
       count(DISTINCT feature)::BIGINT AS n_features, count(DISTINCT sample_id)::BIGINT AS n_samples,
       count(*) FILTER (WHERE value IS NULL OR isnan(value))::BIGINT AS n_null_values
FROM expression_values
