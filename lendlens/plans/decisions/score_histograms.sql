WITH judged AS (
    SELECT replace(name, '_pd', '') AS model, score, defaulted AS y
    FROM (SELECT DISTINCT * FROM credit_decisions) UNPIVOT (score FOR name IN (champion_pd, challenger_pd))
    WHERE defaulted IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT model, bin::INT AS bin, bin / 40 AS bin_lo, (bin + 1) / 40 AS bin_hi,
       count(*) FILTER (least(floor(40 * score), 39) = bin AND y = 0) AS n_good,
       count(*) FILTER (least(floor(40 * score), 39) = bin AND y = 1) AS n_bad
FROM judged, range(40) AS bins(bin)
GROUP BY model, bins.bin
