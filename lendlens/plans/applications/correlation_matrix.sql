WITH cells AS (
    SELECT application_id, name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT DISTINCT * FROM applications) UNPIVOT INCLUDE NULLS (raw FOR name IN (
        age, monthly_income_pln, employment_length_years, loan_amount_pln, credit_utilization, debt_to_income,
        savings_balance_pln, num_existing_loans, defaulted
    ))
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n, corr(a.x, b.x) AS r
    FROM cells AS a JOIN cells AS b USING (application_id)
    GROUP BY ALL
)
SELECT column_a, column_b, n, CASE WHEN isfinite(r) THEN r END AS pearson,
       coalesce(column_a <> column_b AND abs(pearson) > 0.8, false) AS redundant
FROM pairs
