WITH payers AS (
    SELECT bill_amt_aug AS bill, pay_amt_sep AS payment
    FROM card_accounts
    WHERE isfinite(pay_amt_sep) AND isfinite(bill_amt_aug) AND pay_amt_sep > 0 AND bill_amt_aug > 0
),
cuts AS (
    SELECT list_distinct([
        xs[k * m // 10 + 1] + (xs[(k * m + 9) // 10 + 1] - xs[k * m // 10 + 1]) * (k * m % 10 / 10)
        FOR k IN range(1, 10)
    ]) AS edges
    FROM (SELECT list(bill ORDER BY bill) AS xs, count(*) - 1 AS m FROM payers HAVING min(bill) < max(bill))
),
fits AS (
    SELECT target, y, len([edge FOR edge IN edges IF edge < bill])::INT AS bin,
           regr_intercept(y, log10(bill)) OVER own + regr_slope(y, log10(bill)) OVER own * log10(bill) AS fitted
    FROM (SELECT bill, unnest(['raw', 'log']) AS target, unnest([payment, log10(payment)]) AS y FROM payers), cuts
    WINDOW own AS (PARTITION BY target)
)
SELECT target, bin, count(*) AS n, avg(fitted) AS mean_fitted, avg(y - fitted) AS mean_residual,
       stddev_samp(y - fitted) AS sd_residual
FROM fits
GROUP BY ALL
