WITH c AS (SELECT species AS k, avg(sepal_length) a, avg(sepal_width) b, avg(petal_length) cc, avg(petal_width) d
       FROM blooms GROUP BY species),
dist AS (SELECT x.id, x.species, c.k,
                power(x.sepal_length - c.a, 2) + power(x.sepal_width - c.b, 2) + power(x.petal_length - c.cc, 2)
                + power(x.petal_width - c.d, 2) AS d2
         FROM blooms x, c),
best AS (SELECT id, species, arg_min(k, (d2, k)) AS cluster, min(d2) AS d2 FROM dist GROUP BY id, species),
sw AS (SELECT species, CASE WHEN cluster = 0 THEN 1 WHEN cluster = 1 THEN 0 ELSE cluster END AS swapped FROM best)
SELECT count(*) FILTER (WHERE swapped = species)::BIGINT AS correct,
       count(*) FILTER (WHERE swapped <> species)::BIGINT AS incorrect,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE swapped = species))::DOUBLE / count(*) END AS accuracy
FROM sw
