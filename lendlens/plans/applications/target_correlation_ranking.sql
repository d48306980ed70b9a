WITH observed AS (
    SELECT feature, x, defaulted AS y
    FROM (SELECT DISTINCT * FROM applications) UNPIVOT (x FOR feature IN (
        age, monthly_income_pln, employment_length_years, loan_amount_pln, credit_utilization, debt_to_income,
        savings_balance_pln, num_existing_loans
    ))
    WHERE isfinite(x) AND defaulted IN (0, 1)
),
placed AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS rank_y,
           sum(1 - y) OVER (PARTITION BY feature ORDER BY x)
               - sum(1 - y) OVER (PARTITION BY feature ORDER BY x DESC) AS goods_below_less_above
    FROM observed
),
measured AS (
    SELECT feature, count(*) AS n, nullif(corr(x, y), 'nan') AS pearson,
           nullif(corr(rank_x, rank_y), 'nan') AS spearman,
           sum(y * goods_below_less_above) / nullif(n * (n - 1) / 2, 0) AS kendall_tau_a
    FROM placed
    GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY abs(pearson) DESC NULLS LAST, feature)::INT AS strength_rank FROM measured
