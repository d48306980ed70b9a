WITH flags AS (
    SELECT savings_balance_pln, loan_amount_pln, CASE WHEN defaulted IN (0, 1) THEN defaulted END AS outcome,
           NOT coalesce(isfinite(COLUMNS('^(monthly_income|employment_length|months_since)_')), false)
    FROM (SELECT DISTINCT * FROM applications)
),
cells AS (
    SELECT gap, proxy, missing, outcome, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT *, monthly_income_pln OR employment_length_years OR months_since_last_delinquency AS "any" FROM flags)
    UNPIVOT (missing FOR gap IN (monthly_income_pln, employment_length_years, months_since_last_delinquency, "any"))
    UNPIVOT INCLUDE NULLS (raw FOR proxy IN (savings_balance_pln, loan_amount_pln))
)
SELECT gap, proxy, avg(missing::INT) AS missing_rate, median(x) AS median_all,
       median(x) FILTER (missing) AS median_missing, median(x) FILTER (NOT missing) AS median_present,
       avg(outcome) FILTER (missing) AS bad_rate_missing, avg(outcome) FILTER (NOT missing) AS bad_rate_present
FROM cells
GROUP BY ALL
