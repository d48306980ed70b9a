WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
cuts AS (
    SELECT model, list_distinct([
        xs[k * m // 10 + 1] + (xs[(k * m + 9) // 10 + 1] - xs[k * m // 10 + 1]) * (k * m % 10 / 10)
        FOR k IN range(1, 10)
    ]) AS edges
    FROM (SELECT model, list(score ORDER BY score) AS xs, count(*) - 1 AS m FROM judged GROUP BY model)
)
SELECT model, len([edge FOR edge IN edges IF edge < score])::INT AS bin, count(*) AS n, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, avg(y) AS observed_rate
FROM judged JOIN cuts USING (model)
GROUP BY model, bin
