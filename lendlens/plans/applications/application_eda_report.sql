WITH once AS (SELECT DISTINCT * FROM applications),
numbers AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT COLUMNS(* EXCLUDE (
            application_id, customer_id, applied_at, housing, purpose, region, broker, currency, checking_status
        ))::DOUBLE
        FROM once
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
),
levels AS (
    SELECT column_name, level, count(*) AS n
    FROM once UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (housing, purpose, region, broker, currency, checking_status)
    )
    GROUP BY ALL
)
SELECT column_name, count(x) AS n_present, avg((x IS NULL)::INT) AS missing_rate, count(DISTINCT x) AS n_distinct,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
       CASE WHEN min(x) < max(x) THEN skewness(x) END AS skewness
FROM numbers
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, sum(if(level IS NULL, 0, n))::BIGINT AS n_present,
       sum(if(level IS NULL, n, 0)) / sum(n) AS missing_rate, count(level) AS n_distinct,
       first(level ORDER BY n DESC, level) FILTER (level IS NOT NULL) AS top_level,
       max(n) FILTER (level IS NOT NULL) AS top_count
FROM levels
GROUP BY column_name
