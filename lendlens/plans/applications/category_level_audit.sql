WITH once AS (SELECT DISTINCT * FROM applications),
levels AS (
    SELECT column_name, level, count(*) AS n, (SELECT count(*) FROM once) AS total
    FROM once UNPIVOT INCLUDE NULLS (level FOR column_name IN (housing, purpose, region, checking_status, broker))
    GROUP BY column_name, level
)
SELECT column_name, level, n, n / total AS share, 100 * n < total AS rare, lower(trim(level, ' ')) AS canonical,
       count(*) OVER (PARTITION BY column_name, lower(trim(level, ' '))) AS n_spellings,
       count(level) OVER (PARTITION BY column_name) / total AS distinct_share
FROM levels
