WITH parsed AS (
    SELECT DISTINCT record_id, account_id, exported_at,
           nullif(nullif(try_cast(
               regexp_extract(COLUMNS('^x\d+$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
           ), 'inf'), '-inf'),
           CASE WHEN lower(trim(y, ' ')) IN ('1', 'bad') THEN 1 WHEN lower(trim(y, ' ')) IN ('0', 'good') THEN 0 END
               AS defaulted
    FROM card_feed
)
SELECT record_id, account_id,
       x1 AS limit_bal, x2 AS sex, x3 AS education, x4 AS marriage, x5 AS age, x6 AS pay_status_sep,
       x7 AS pay_status_aug, x8 AS pay_status_jul, x9 AS pay_status_jun, x10 AS pay_status_may,
       x11 AS pay_status_apr, x12 AS bill_amt_sep, x13 AS bill_amt_aug, x14 AS bill_amt_jul, x15 AS bill_amt_jun,
       x16 AS bill_amt_may, x17 AS bill_amt_apr, x18 AS pay_amt_sep, x19 AS pay_amt_aug, x20 AS pay_amt_jul,
       x21 AS pay_amt_jun, x22 AS pay_amt_may, x23 AS pay_amt_apr, defaulted
FROM parsed
