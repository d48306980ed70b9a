SELECT bar, count(category) AS n, count(desk) FILTER (sure) AS n_auto, n_auto / nullif(n, 0) AS auto_share,
       1 - auto_share AS queue_share, avg((desk = category)::INT) FILTER (sure) AS auto_accuracy
FROM (
    SELECT *, isfinite(desk_confidence) AND desk_confidence BETWEEN bar AND 1 AS sure
    FROM (VALUES (0::DOUBLE), (0.5), (0.6), (0.7)) AS bars(bar) LEFT JOIN complaints ON category IS NOT NULL
)
GROUP BY bar
