WITH observed AS (
    SELECT application_id, feature, x, defaulted, if(feature IN ('debt_to_income', 'loan_amount_pln'), 5, 10) AS q
    FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT (x FOR feature IN (debt_to_income, loan_amount_pln, credit_utilization, num_existing_loans))
    WHERE isfinite(x) AND defaulted IN (0, 1)
),
sorted AS (SELECT feature, q, list(x ORDER BY x) AS xs, count(*) - 1 AS m FROM observed GROUP BY ALL),
cuts AS (
    SELECT feature, list_sort(list_distinct([
        xs[k * m // q + 1] + (xs[(k * m + q - 1) // q + 1] - xs[k * m // q + 1]) * (k * m % q / q)
        FOR k IN range(q + 1)
    ])) AS edges
    FROM sorted
),
binned AS (
    SELECT *, greatest(len([edge FOR edge IN edges IF edge < x]) - 1, 0)::INT AS bin
    FROM observed JOIN cuts USING (feature)
)
SELECT feature, bin, any_value(edges[bin + 1]) AS bin_lo, any_value(coalesce(edges[bin + 2], edges[1])) AS bin_hi,
       (bin_lo + bin_hi) / 2 AS midpoint, count(*) AS n, sum(defaulted)::BIGINT AS n_bad, avg(defaulted) AS rate
FROM binned
GROUP BY feature, bin
