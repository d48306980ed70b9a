WITH cells AS (
    SELECT application_id, applied_at, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (monthly_income_pln, savings_balance_pln, loan_amount_pln))
),
sorted AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS sd, list(x ORDER BY x) AS xs, count(*) - 1 AS m
    FROM cells
    WHERE applied_at < '2025-07-01' AND x IS NOT NULL
    GROUP BY feature
),
fitted AS (
    SELECT feature, mean, sd, [
        xs[k * m // 100 + 1] + (xs[(k * m + 99) // 100 + 1] - xs[k * m // 100 + 1]) * (k * m % 100 / 100)
        FOR k IN range(1, 100)
    ] AS percentiles
    FROM sorted
)
SELECT application_id, feature, CASE WHEN x >= 0 THEN ln(1 + x) END AS log_value,
       CASE WHEN x + mean IS NOT NULL THEN least(greatest(x, percentiles[1]), percentiles[99]) END AS capped,
       (x - mean) / if(sd = 0, 1, sd) AS z_score,
       CASE WHEN x IS NOT NULL THEN len([edge FOR edge IN list_distinct(percentiles[10:90:10]) IF edge < x])::INT END
           AS bin,
       x > percentiles[75] AS is_high
FROM cells LEFT JOIN fitted USING (feature)
