SELECT f.id, f.sepal_length, f.sepal_width, f.petal_length, f.petal_width, l.species AS cluster
FROM blooms f LEFT JOIN (SELECT id, species FROM blooms) l ON f.id = l.id
