WITH names AS (
    SELECT unnest(['age', 'monthly_income_pln', 'employment_length_years', 'loan_amount_pln', 'credit_utilization',
                   'debt_to_income', 'savings_balance_pln', 'num_existing_loans']) AS name
), cells AS (
    SELECT application_id, name, value::DOUBLE AS value FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT (value FOR name IN (age, monthly_income_pln, employment_length_years, loan_amount_pln, credit_utilization,
                                debt_to_income, savings_balance_pln, num_existing_loans))
    WHERE isfinite(value)
), ranked AS (
    SELECT a.name AS column_a, b.name AS column_b,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY a.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, a.value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY a.name, b.name ORDER BY b.value)
               + (count(*) OVER (PARTITION BY a.name, b.name, b.value) - 1) / 2 AS y
    FROM cells a JOIN cells b ON a.application_id = b.application_id AND a.name < b.name
), moments AS (
    SELECT column_a, column_b, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
    FROM ranked GROUP BY ALL
), pairs AS (
    SELECT column_a, column_b, count_if(low.y < high.y) AS alike, count_if(low.y > high.y) AS opposed
    FROM ranked low JOIN ranked high USING (column_a, column_b) WHERE low.x < high.x GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS n, coalesce(alike, 0)::BIGINT AS concordant,
       coalesce(opposed, 0)::BIGINT AS discordant,
       if(n > 1, (concordant - discordant) / (n * (n - 1) / 2), NULL) AS kendall_tau_a, spearman
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN moments USING (column_a, column_b) LEFT JOIN pairs USING (column_a, column_b)
