WITH s AS (SELECT avg(sepal_length) m0, avg(sepal_width) m1, avg(petal_length) m2, avg(petal_width) m3,
                  CASE WHEN stddev_pop(sepal_length) = 0 THEN 1 ELSE stddev_pop(sepal_length) END s0,
                  CASE WHEN stddev_pop(sepal_width) = 0 THEN 1 ELSE stddev_pop(sepal_width) END s1,
                  CASE WHEN stddev_pop(petal_length) = 0 THEN 1 ELSE stddev_pop(petal_length) END s2,
                  CASE WHEN stddev_pop(petal_width) = 0 THEN 1 ELSE stddev_pop(petal_width) END s3 FROM blooms)
SELECT id, [(sepal_length - m0) / s0, (sepal_width - m1) / s1, (petal_length - m2) / s2, (petal_width - m3) / s3] AS z
FROM blooms, s
