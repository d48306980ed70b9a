WITH judged AS (SELECT category, desk FROM complaints WHERE category IS NOT NULL AND desk IS NOT NULL),
classes AS (
    SELECT 'class' AS kind, label, count(*) FILTER (category = label) AS n_actual,
           count(*) FILTER (desk = label) AS n_predicted,
           count(*) FILTER (category = label AND desk = label) AS n_correct,
           n_correct / greatest(n_predicted, 1) AS precision, n_correct / greatest(n_actual, 1) AS recall,
           2 * n_correct / (n_actual + n_predicted) AS f1
    FROM judged, (SELECT DISTINCT unnest([category, desk]) AS label FROM judged)
    GROUP BY label
)
SELECT * FROM classes
UNION ALL
SELECT mean, NULL, sum(n_actual)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       sum(w * precision) / sum(w), sum(w * recall) / sum(w), sum(w * f1) / sum(w)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, n_actual]) AS w FROM classes)
GROUP BY mean
