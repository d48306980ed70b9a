WITH parsed AS (
    SELECT DISTINCT record_id, account_id, exported_at,
           nullif(nullif(try_cast(
               regexp_extract(COLUMNS('^x\d+$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE
           ), 'inf'), '-inf'),
           CASE WHEN lower(trim(y, ' ')) IN ('1', 'bad') THEN 1 WHEN lower(trim(y, ' ')) IN ('0', 'good') THEN 0 END
               AS defaulted
    FROM card_feed
),
winners AS (
    SELECT * FROM parsed
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY exported_at DESC, record_id DESC) = 1
)
SELECT account_id, 'kept' AS origin, NULL::BIGINT AS record_id,
       if(isfinite(COLUMNS(* EXCLUDE (account_id, collections_contact, defaulted))::DOUBLE),
          COLUMNS(* EXCLUDE (account_id, collections_contact, defaulted))::DOUBLE, NULL),
       defaulted
FROM (SELECT * FROM card_accounts WHERE account_id NOT IN (SELECT account_id FROM winners))
UNION ALL
SELECT account_id, if(account_id IN (SELECT account_id FROM card_accounts), 'updated', 'inserted'), record_id,
       COLUMNS('^x\d+$'), defaulted
FROM winners
