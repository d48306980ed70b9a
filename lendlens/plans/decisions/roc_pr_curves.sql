WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT DISTINCT model, score, (sum(y) OVER flagged)::BIGINT AS tp, (sum(1 - y) OVER flagged)::BIGINT AS fp,
       tp / nullif(sum(y) OVER whole, 0) AS tpr, fp / nullif(sum(1 - y) OVER whole, 0) AS fpr,
       tp / (tp + fp) AS precision
FROM judged
WINDOW whole AS (PARTITION BY model), flagged AS (PARTITION BY model ORDER BY score DESC)
