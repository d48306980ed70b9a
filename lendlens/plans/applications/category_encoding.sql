WITH cells AS (
    SELECT application_id, applied_at < '2025-07-01' AS training, name, lower(trim(spelled, ' ')) AS level
    FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT INCLUDE NULLS (spelled FOR name IN (housing, purpose, region, checking_status))
),
counted AS (
    SELECT *, count(*) FILTER (training) OVER (PARTITION BY name, level) AS holders,
           count(*) FILTER (training) OVER (PARTITION BY name) AS training_rows
    FROM cells
)
SELECT application_id, name || '_' || if(holders > 0 AND 100 * holders >= training_rows, level, 'other') AS feature,
       1 AS code
FROM counted
WHERE name <> 'checking_status' AND level IS NOT NULL
UNION ALL
SELECT application_id, 'checking_ord', (list_position(['none', 'low', 'medium', 'high'], level) - 1)::INT AS code
FROM cells
WHERE name = 'checking_status' AND code IS NOT NULL
