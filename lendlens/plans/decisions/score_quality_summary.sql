WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, channel, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
sliced AS (
    SELECT model, score, y, unnest([false, true]) AS overall, unnest([channel, NULL]) AS channel,
           least(greatest(score, 0.000001), 0.999999) AS p
    FROM judged
),
placed AS (
    SELECT *, (2 * y - 1) * ln(p / (1 - p)) AS margin, avg(y) OVER flagged AS precision,
           sum(y) OVER flagged / nullif(sum(y) OVER whole, 0) AS tpr,
           sum(1 - y) OVER flagged / nullif(sum(1 - y) OVER whole, 0) AS fpr,
           sum(1 - y) OVER tied / nullif(sum(1 - y) OVER whole, 0) AS tied_goods
    FROM sliced
    WINDOW whole AS (PARTITION BY model, overall, channel),
           flagged AS (PARTITION BY model, overall, channel ORDER BY score DESC),
           tied AS (PARTITION BY model, overall, channel, score)
)
SELECT model, overall, channel, count(*) AS n, avg(1 - fpr + tied_goods / 2) FILTER (y = 1) AS auc,
       2 * auc - 1 AS gini, max(abs(tpr - fpr)) AS ks,
       avg(precision) FILTER (y = 1 AND fpr IS NOT NULL) AS average_precision,
       avg(ln(1 + exp(-margin))) AS log_loss, avg(greatest(0, 1 - margin)) AS hinge_loss,
       avg(((score >= 0.5) <> (y = 1))::INT) AS error_rate
FROM placed
GROUP BY model, overall, channel
