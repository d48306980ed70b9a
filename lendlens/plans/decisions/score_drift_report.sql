WITH scored AS (
    SELECT date_trunc('month', decided_at)::DATE AS month_start, sex, champion_pd AS score,
           CASE WHEN defaulted IN (0, 1) THEN defaulted END AS y, (champion_pd >= 0.26)::INT AS declined
    FROM (SELECT DISTINCT * FROM credit_decisions)
    WHERE isfinite(champion_pd) AND champion_pd BETWEEN 0 AND 1
),
placed AS (
    SELECT *, sum(1 - y) OVER (PARTITION BY month_start ORDER BY score)
                  - sum(1 - y) OVER (PARTITION BY month_start, score) / 2 AS goods_outscored
    FROM (FROM scored UNION ALL SELECT * REPLACE (NULL AS month_start) FROM scored WHERE month_start < '2024-07-01')
),
measures AS (
    SELECT month_start, count(*) AS n, avg(declined) AS decline_rate,
           avg(declined) FILTER (sex = 1) - avg(declined) FILTER (sex = 2) AS sex_gap, avg(y) AS bad_rate,
           2 * sum(y * goods_outscored) / nullif(sum(y) * sum(1 - y), 0) - 1 AS gini
    FROM placed
    GROUP BY month_start
)
SELECT own.*, own.decline_rate - base.decline_rate AS decline_shift, own.sex_gap - base.sex_gap AS gap_shift,
       own.bad_rate - base.bad_rate AS bad_shift, own.gini - base.gini AS gini_shift
FROM measures AS own LEFT JOIN measures AS base ON base.month_start IS NULL
WHERE own.month_start IS NOT NULL
