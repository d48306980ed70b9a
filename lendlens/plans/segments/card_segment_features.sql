WITH behaviour AS (
    SELECT account_id, log10(limit_bal) AS log_limit, age,
           least(greatest(bill_amt_sep / limit_bal, -0.5), 2) AS utilisation,
           len(list_filter(list_value(*COLUMNS('^pay_status')), lambda status: status > 0)) AS months_delayed,
           least(greatest(pay_amt_sep / greatest(bill_amt_sep, 1), 0), 2) AS pay_ratio,
           least(greatest((bill_amt_sep - bill_amt_apr) / limit_bal, -2), 2) AS bill_trend
    FROM card_accounts
    WHERE isfinite(COLUMNS(*)::DOUBLE) AND limit_bal > 0
)
SELECT account_id,
       coalesce(
           (COLUMNS(* EXCLUDE (account_id)) - avg(COLUMNS(* EXCLUDE (account_id))) OVER ())
               / nullif(stddev_pop(COLUMNS(* EXCLUDE (account_id))) OVER (), 0),
           0
       )
FROM behaviour
