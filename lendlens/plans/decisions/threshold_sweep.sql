WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
grid AS (SELECT step::INT AS step, round(0.05 + 0.7::DOUBLE * step / 49, 6) AS threshold FROM range(50) AS steps(step)),
counts AS (
    SELECT model, step, threshold,
           count(*) FILTER (score >= threshold AND y = 1) AS tp, count(*) FILTER (score >= threshold AND y = 0) AS fp,
           count(*) FILTER (score < threshold AND y = 1) AS fn, count(*) FILTER (score < threshold AND y = 0) AS tn
    FROM judged, grid
    GROUP BY ALL
)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       (fp + tn) / (tp + fp + fn + tn) AS baseline_accuracy
FROM counts
