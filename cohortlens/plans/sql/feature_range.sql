SELECT 'mean_radius' AS feature, min(mean_radius)::DOUBLE AS min, max(mean_radius)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_texture' AS feature, min(mean_texture)::DOUBLE AS min, max(mean_texture)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_perimeter' AS feature, min(mean_perimeter)::DOUBLE AS min, max(mean_perimeter)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_area' AS feature, min(mean_area)::DOUBLE AS min, max(mean_area)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_smoothness' AS feature, min(mean_smoothness)::DOUBLE AS min, max(mean_smoothness)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_compactness' AS feature, min(mean_compactness)::DOUBLE AS min, max(mean_compactness)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_concavity' AS feature, min(mean_concavity)::DOUBLE AS min, max(mean_concavity)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_concave_points' AS feature, min(mean_concave_points)::DOUBLE AS min, max(mean_concave_points)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_symmetry' AS feature, min(mean_symmetry)::DOUBLE AS min, max(mean_symmetry)::DOUBLE AS max FROM biopsies
UNION ALL
SELECT 'mean_fractal_dimension' AS feature, min(mean_fractal_dimension)::DOUBLE AS min, max(mean_fractal_dimension)::DOUBLE AS max FROM biopsies
