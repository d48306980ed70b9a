WITH stored AS (SELECT if(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*), NULL) FROM card_accounts),
ratios AS (
    SELECT *, bill_amt_sep / if(limit_bal > 0, limit_bal, NULL) AS used,
           pay_amt_sep / if(bill_amt_sep < 1, 1, bill_amt_sep) AS paid,
           (bill_amt_sep - bill_amt_apr) / if(limit_bal > 0, limit_bal, NULL) AS trend
    FROM stored
)
SELECT account_id, limit_bal, age, if(sex = 2, 1, 0) AS female, education, if(marriage = 1, 1, 0) AS married,
       pay_status_sep AS pay_delay_recent,
       len(list_filter(list_value(*COLUMNS('^pay_status')), lambda status: status > 0))::INT AS months_delayed_6m,
       CASE WHEN used < -0.5 THEN -0.5 WHEN used > 2 THEN 2 ELSE used END AS utilisation,
       CASE WHEN paid < 0 THEN 0 WHEN paid > 2 THEN 2 ELSE paid END AS pay_ratio,
       CASE WHEN trend < -2 THEN -2 WHEN trend > 2 THEN 2 ELSE trend END AS bill_trend,
       defaulted,
       account_id IN (
           SELECT account_id FROM stored WHERE COLUMNS(*) IS NOT NULL AND limit_bal > 0 AND defaulted IN (0, 1)
       ) AS complete
FROM ratios
