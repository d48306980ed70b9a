WITH raw AS (
    SELECT series, x, defaulted
    FROM (SELECT DISTINCT * FROM applications) UNPIVOT (x FOR series IN (
        age, monthly_income_pln, debt_to_income, credit_utilization, loan_amount_pln, employment_length_years
    ))
    WHERE isfinite(x)
),
observed AS (
    SELECT *, 30 AS bins FROM raw
    UNION ALL
    SELECT 'log10_income', log10(x), defaulted, 50 FROM raw WHERE series = 'monthly_income_pln' AND x > 0
),
grid AS (
    SELECT series, bins, unnest(range(bins))::INT AS bin, low - if(low = high, 0.5, 0) AS lo,
           high + if(low = high, 0.5, 0) AS hi
    FROM (SELECT series, bins, min(x) AS low, max(x) AS high FROM observed GROUP BY ALL)
),
placed AS (
    SELECT *, least(floor(bins * (x - lo) / (hi - lo)), bins - 1) = bin AS inside
    FROM grid JOIN observed USING (series, bins)
)
SELECT series, bin, lo + bin * (hi - lo) / bins AS bin_lo, lo + (bin + 1) * (hi - lo) / bins AS bin_hi,
       count(*) FILTER (inside) AS n, count(*) FILTER (inside AND defaulted = 1) AS n_bad
FROM placed
GROUP BY ALL
