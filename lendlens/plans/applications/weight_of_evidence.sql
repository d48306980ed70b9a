WITH settled AS (SELECT DISTINCT * FROM applications WHERE defaulted IN (0, 1)),
numbers AS (
    SELECT feature, defaulted, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM settled UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        age, monthly_income_pln, employment_length_years, loan_amount_pln, credit_utilization, debt_to_income,
        savings_balance_pln, num_existing_loans, months_since_last_delinquency
    ))
),
cuts AS (
    SELECT feature, list_distinct([
        xs[k * m // 5 + 1] + (xs[(k * m + 4) // 5 + 1] - xs[k * m // 5 + 1]) * (k * m % 5 / 5) FOR k IN range(1, 5)
    ]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS m FROM numbers WHERE x IS NOT NULL GROUP BY ALL)
),
binned AS (
    SELECT feature, CASE WHEN x IS NOT NULL THEN len([edge FOR edge IN edges IF edge < x])::VARCHAR END AS bin,
           defaulted
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL
    SELECT feature, lower(trim(level, ' ')), defaulted
    FROM settled UNPIVOT INCLUDE NULLS (level FOR feature IN (housing, purpose, region, checking_status))
),
counts AS (
    SELECT feature, bin, sum(1 - defaulted)::BIGINT AS n_good, sum(defaulted)::BIGINT AS n_bad FROM binned GROUP BY ALL
),
shares AS (
    SELECT *, if(n_good = 0 OR n_bad = 0, 0.5, 0) AS added,
           (n_good + added) / nullif(sum(n_good) OVER (PARTITION BY feature), 0) AS g,
           (n_bad + added) / nullif(sum(n_bad) OVER (PARTITION BY feature), 0) AS b
    FROM counts
)
SELECT feature, bin, n_good, n_bad, ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS iv
FROM shares
