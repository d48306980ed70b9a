WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
costs AS (
    SELECT model, miss_cost, threshold, sum(if(score >= threshold, 1 - y, miss_cost * y)) / count(*) AS cost
    FROM judged, (VALUES (3), (10), (50)) AS prices(miss_cost),
         (SELECT round(0.02 + 0.88::DOUBLE * step / 119, 6) AS threshold FROM range(120) AS steps(step))
    GROUP BY ALL
)
SELECT model, miss_cost, first(threshold ORDER BY cost, threshold) AS best_threshold, min(cost) AS best_cost,
       first(cost ORDER BY abs(threshold - 0.5)) AS half_cost, 1 - best_cost / nullif(half_cost, 0) AS saving,
       1 / (1 + miss_cost) AS break_even
FROM costs
GROUP BY model, miss_cost
