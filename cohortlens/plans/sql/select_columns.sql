SELECT id, mean_radius, mean_smoothness FROM biopsies
