WITH levels AS (
    SELECT application_id, name, lower(trim(raw, ' ')) AS level
    FROM (SELECT DISTINCT * REPLACE (defaulted::VARCHAR AS defaulted) FROM applications)
    UNPIVOT (raw FOR name IN (housing, purpose, region, checking_status, broker, defaulted))
),
observed AS (
    SELECT a.name AS column_a, b.name AS column_b, a.level AS level_a, b.level AS level_b, count(*) AS seen
    FROM levels AS a JOIN levels AS b ON a.application_id = b.application_id AND a.name < b.name
    GROUP BY ALL
),
cells AS (
    SELECT column_a, column_b, level_a, level_b, n, coalesce(seen, 0) AS seen, total_a * total_b / n AS expected
    FROM (SELECT column_a, column_b, sum(seen)::BIGINT AS n FROM observed GROUP BY ALL)
    JOIN (SELECT column_a, column_b, level_a, sum(seen) AS total_a FROM observed GROUP BY ALL)
        USING (column_a, column_b)
    JOIN (SELECT column_a, column_b, level_b, sum(seen) AS total_b FROM observed GROUP BY ALL)
        USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, level_a, level_b)
)
SELECT column_a, column_b, n, count(DISTINCT level_a) AS levels_a, count(DISTINCT level_b) AS levels_b,
       CASE WHEN least(levels_a, levels_b) > 1 THEN sum((seen - expected) ** 2 / expected) END AS chi2,
       sqrt(chi2 / (n * (least(levels_a, levels_b) - 1))) AS cramers_v
FROM cells
GROUP BY column_a, column_b, n
