WITH members AS (
    SELECT attribute, group_name, score, y
    FROM (
        SELECT champion_pd AS score, defaulted AS y, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
               CASE WHEN age < 35 THEN 'under_35' WHEN age >= 35 THEN '35_plus' END AS age
        FROM (SELECT DISTINCT * FROM credit_decisions)
        WHERE defaulted IN (0, 1) AND isfinite(champion_pd) AND champion_pd BETWEEN 0 AND 1
    ) UNPIVOT (group_name FOR attribute IN (sex, age))
),
rates AS (
    SELECT threshold, attribute, group_name, count(*) AS n, avg(y) AS base_rate,
           avg((score >= threshold)::INT) AS decline_rate, avg((score >= threshold)::INT) FILTER (y = 0) AS fpr,
           avg((score < threshold)::INT) FILTER (y = 1) AS fnr, avg(score) - avg(y) AS score_bias
    FROM members, (VALUES (0.26::DOUBLE), (0.5)) AS thresholds(threshold)
    GROUP BY ALL
)
SELECT *, max(decline_rate) OVER peers - min(decline_rate) OVER peers AS parity_gap,
       max(fpr) OVER peers - min(fpr) OVER peers AS fpr_gap, max(fnr) OVER peers - min(fnr) OVER peers AS fnr_gap,
       max(score_bias) OVER peers - min(score_bias) OVER peers AS calibration_gap
FROM rates
WINDOW peers AS (PARTITION BY threshold, attribute)
