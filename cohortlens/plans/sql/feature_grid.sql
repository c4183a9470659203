WITH r AS (SELECT min(mean_radius) AS lx, max(mean_radius) AS hx, min(mean_smoothness) AS ly, max(mean_smoothness) AS hy FROM biopsies)
SELECT id, (id % 300)::INTEGER AS ix, (id // 300)::INTEGER AS iy,
       CASE WHEN id % 300 = 299 THEN hx ELSE lx + (id % 300) * (hx - lx) / 299.0 END AS x,
       CASE WHEN id // 300 = 299 THEN hy ELSE ly + (id // 300) * (hy - ly) / 299.0 END AS y
FROM range(90000) t(id), r
