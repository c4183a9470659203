WITH r AS (SELECT min(mean_radius) AS lx, max(mean_radius) AS hx, min(mean_smoothness) AS ly, max(mean_smoothness) AS hy FROM biopsies)
SELECT CASE WHEN hx = lx THEN 0 ELSE least(floor((mean_radius - lx) / (hx - lx) * 50), 50 - 1) END::INTEGER AS bx, CASE WHEN hy = ly THEN 0 ELSE least(floor((mean_smoothness - ly) / (hy - ly) * 50), 50 - 1) END::INTEGER AS "by", diagnosis AS hue, count(*)::BIGINT AS count
FROM biopsies, r GROUP BY ALL
