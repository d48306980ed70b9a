WITH points AS (SELECT * FROM dispute_points WHERE isfinite(x) AND isfinite(y))
SELECT a.point_id, sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 10)[10]) AS k_distance
FROM points AS a, points AS b
GROUP BY a.point_id
