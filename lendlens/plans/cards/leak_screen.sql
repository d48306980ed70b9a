WITH observed AS (
    SELECT feature, x, defaulted AS y,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM card_accounts UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (account_id, defaulted))))
    WHERE isfinite(x) AND defaulted IN (0, 1)
),
features AS (
    SELECT feature, count(*) AS n, n - 1 AS m, list(x ORDER BY x) AS xs,
           nullif(sum(y), 0) AS bads, nullif(sum(1 - y), 0) AS goods,
           (sum(place * y) - bads * (bads + 1) / 2) / (bads * goods) AS auc
    FROM observed
    GROUP BY feature
),
cuts AS (
    SELECT * EXCLUDE (xs), list_distinct([
        xs[k * m // 5 + 1] + (xs[(k * m + 4) // 5 + 1] - xs[k * m // 5 + 1]) * (k * m % 5 / 5) FOR k IN range(1, 5)
    ]) AS edges
    FROM features
),
bins AS (
    SELECT feature, n, auc, len([edge FOR edge IN edges IF edge < x]) AS bin, if(min(y) = max(y), 0.5, 0) AS added,
           (sum(1 - y) + added) / goods AS g, (sum(y) + added) / bads AS b
    FROM observed JOIN cuts USING (feature)
    GROUP BY feature, n, auc, bin, goods, bads
)
SELECT feature, n, auc, abs(2 * auc - 1) AS gini, sum((g - b) * ln(g / b)) AS iv,
       coalesce(iv > 0.5 OR abs(2 * auc - 1) >= 0.9, false) AS suspicious
FROM bins
GROUP BY feature, n, auc
