WITH cells AS (
    SELECT feature, dimension, lower(trim(spelled, ' ')) AS level, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT INCLUDE NULLS (spelled FOR dimension IN (housing, purpose, region, checking_status))
    UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (monthly_income_pln, employment_length_years, months_since_last_delinquency)
    )
),
levels AS (
    SELECT feature, dimension, level, count(*) AS n, avg((x IS NULL)::INT) AS missing_rate, avg(x) AS group_mean
    FROM cells
    GROUP BY ALL
)
SELECT levels.*, naive_mean,
       sum(n * group_mean) OVER peers / sum(n) FILTER (group_mean IS NOT NULL) OVER peers AS reweighted_mean
FROM levels JOIN (SELECT feature, avg(x) AS naive_mean FROM cells GROUP BY feature) USING (feature)
WINDOW peers AS (PARTITION BY feature, dimension)
