WITH observed AS (
    SELECT lower(trim(purpose, ' ')) AS purpose, loan_amount_pln AS x, defaulted AS y
    FROM (SELECT DISTINCT * FROM applications)
    WHERE defaulted IN (0, 1) AND isfinite(loan_amount_pln)
),
lines AS (
    SELECT grouping(purpose) = 1 AS pooled, purpose, count(*) AS n,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r2
    FROM observed
    GROUP BY ROLLUP (purpose)
)
SELECT *, coalesce(sign(slope) * (SELECT sign(slope) FROM lines WHERE pooled) < 0, false) AS reversed FROM lines
