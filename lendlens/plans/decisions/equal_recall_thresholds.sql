WITH members AS (
    SELECT attribute, group_name, score, y
    FROM (
        SELECT champion_pd AS score, defaulted AS y, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
               CASE WHEN age < 35 THEN 'under_35' WHEN age >= 35 THEN '35_plus' END AS age
        FROM (SELECT DISTINCT * FROM credit_decisions)
        WHERE defaulted IN (0, 1) AND isfinite(champion_pd) AND champion_pd BETWEEN 0 AND 1
    ) UNPIVOT (group_name FOR attribute IN (sex, age))
),
thresholds AS (
    SELECT target_percent, attribute, group_name,
           list(score ORDER BY score DESC)[(target_percent * count(*) + 99) // 100] AS threshold
    FROM members, (VALUES (50), (80), (95)) AS targets(target_percent)
    WHERE y = 1
    GROUP BY target_percent, attribute, group_name
),
rates AS (
    SELECT target_percent, attribute, group_name, threshold, count(*) AS n,
           avg((score >= threshold)::INT) AS decline_rate, avg((score >= threshold)::INT) FILTER (y = 0) AS fpr,
           avg((score < threshold)::INT) FILTER (y = 1) AS fnr
    FROM members JOIN thresholds USING (attribute, group_name)
    GROUP BY ALL
)
SELECT *, max(decline_rate) OVER peers - min(decline_rate) OVER peers AS parity_gap,
       max(fpr) OVER peers - min(fpr) OVER peers AS fpr_gap, max(fnr) OVER peers - min(fnr) OVER peers AS fnr_gap
FROM rates
WINDOW peers AS (PARTITION BY target_percent, attribute)
