WITH cuts AS (
    SELECT DISTINCT feature, cut, count(*) OVER upto AS n_left, count(*) OVER whole - n_left AS n_right,
           avg(defaulted) OVER whole AS p, avg(defaulted) OVER upto AS p_left,
           (sum(defaulted) OVER whole - sum(defaulted) OVER upto) / nullif(n_right, 0) AS p_right
    FROM card_accounts UNPIVOT (cut FOR feature IN (COLUMNS(* EXCLUDE (account_id, collections_contact, defaulted))))
    WHERE isfinite(cut) AND defaulted IN (0, 1)
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY cut)
),
impurities AS (
    SELECT *, 'gini' AS impurity, [2 * r * (1 - r) FOR r IN [p, p_left, p_right]] AS parts FROM cuts
    UNION ALL
    SELECT *, 'entropy', [if(r IN (0, 1), 0, -r * log2(r) - (1 - r) * log2(1 - r)) FOR r IN [p, p_left, p_right]]
    FROM cuts
),
best AS (
    SELECT feature, impurity, cut, parts[1] - (n_left * parts[2] + n_right * parts[3]) / (n_left + n_right) AS gain,
           n_left, n_right
    FROM impurities
    WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature, impurity) - 1e-12
)
SELECT * FROM best QUALIFY cut = min(cut) OVER (PARTITION BY feature, impurity)
