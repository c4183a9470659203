SELECT id, [med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude] AS features,
       med_house_value AS label,
       ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude'] AS feature_names
FROM districts
