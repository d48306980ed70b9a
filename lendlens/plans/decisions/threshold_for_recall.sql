WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
points AS (
    SELECT DISTINCT model, score AS threshold,
           (sum(y) OVER flagged)::BIGINT AS tp, (sum(1 - y) OVER flagged)::BIGINT AS fp,
           (sum(y) OVER whole - tp)::BIGINT AS fn, (sum(1 - y) OVER whole - fp)::BIGINT AS tn
    FROM judged
    WINDOW whole AS (PARTITION BY model), flagged AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, target_percent, threshold, tp, fp, fn, tn, tp / (tp + fn) AS recall, tp / (tp + fp) AS precision
FROM points, (VALUES (50), (80), (95)) AS targets(target_percent)
WHERE tp > 0 AND 100 * tp >= target_percent * (tp + fn)
QUALIFY threshold = max(threshold) OVER (PARTITION BY model, target_percent)
