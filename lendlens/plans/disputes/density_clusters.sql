WITH RECURSIVE points AS (SELECT * FROM dispute_points WHERE isfinite(x) AND isfinite(y)),
near AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS other
    FROM points AS a JOIN points AS b ON b.x BETWEEN a.x - 0.13 AND a.x + 0.13
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.12::DOUBLE * 0.12::DOUBLE
),
cores AS (SELECT point_id FROM near GROUP BY point_id HAVING count(*) >= 10),
links AS MATERIALIZED (SELECT * FROM near WHERE point_id IN (FROM cores) AND other IN (FROM cores)),
named (other, cluster_id) USING KEY (other) AS (
    SELECT point_id, point_id FROM cores
    UNION ALL
    SELECT links.point_id, min(changed.cluster_id)
    FROM named AS changed
    JOIN links ON links.other = changed.other
    JOIN recurring.named AS own ON own.other = links.point_id
    WHERE changed.cluster_id < own.cluster_id
    GROUP BY links.point_id
)
SELECT point_id,
       CASE WHEN count(*) >= 10 THEN 'core' WHEN count(named.other) > 0 THEN 'border' ELSE 'noise' END AS kind,
       coalesce(min(named.cluster_id), -1) AS cluster_id
FROM near LEFT JOIN named ON near.other = named.other
GROUP BY point_id
