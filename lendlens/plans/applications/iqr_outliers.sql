WITH cells AS (
    SELECT feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT DISTINCT * FROM applications) UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        age, monthly_income_pln, employment_length_years, loan_amount_pln, credit_utilization, debt_to_income,
        savings_balance_pln, num_existing_loans
    ))
),
fences AS (
    SELECT feature, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 8) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 8) AS upper_fence
    FROM cells
    GROUP BY feature
)
SELECT fences.*, count(*) FILTER (x < lower_fence) AS n_below, count(*) FILTER (x > upper_fence) AS n_above,
       avg((x < lower_fence)::INT) AS share_below, avg((x > upper_fence)::INT) AS share_above
FROM fences JOIN cells USING (feature)
GROUP BY ALL
