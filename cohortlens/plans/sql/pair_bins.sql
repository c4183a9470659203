WITH r AS (SELECT min(sepal_length) l0, max(sepal_length) h0, min(sepal_width) l1, max(sepal_width) h1,
                  min(petal_length) l2, max(petal_length) h2, min(petal_width) l3, max(petal_width) h3 FROM blooms),
b AS (SELECT species, [CASE WHEN h0 = l0 THEN 0 ELSE least(floor((sepal_length - l0) / (h0 - l0) * 20), 20 - 1) END::INTEGER, CASE WHEN h1 = l1 THEN 0 ELSE least(floor((sepal_width - l1) / (h1 - l1) * 20), 20 - 1) END::INTEGER,
                       CASE WHEN h2 = l2 THEN 0 ELSE least(floor((petal_length - l2) / (h2 - l2) * 20), 20 - 1) END::INTEGER, CASE WHEN h3 = l3 THEN 0 ELSE least(floor((petal_width - l3) / (h3 - l3) * 20), 20 - 1) END::INTEGER] AS bins FROM blooms, r),
ij AS (SELECT i::INTEGER AS i, j::INTEGER AS j FROM range(4) t(i), range(4) u(j))
SELECT ij.i, ij.j, b.bins[ij.i + 1] AS bi, b.bins[ij.j + 1] AS bj, b.species, count(*)::BIGINT AS count
FROM b, ij GROUP BY ALL
