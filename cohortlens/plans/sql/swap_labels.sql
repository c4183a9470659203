SELECT id, species, CASE WHEN species = 0 THEN 1 WHEN species = 1 THEN 0 ELSE species END::INTEGER AS swapped FROM blooms
