SELECT complaint_id, regexp_replace(without_accounts, '\+?\d([ -]?\d){8,}', '[PHONE]', 'g') AS redacted,
       coalesce(len([n FOR n IN digits IF n >= 16]), 0)::INT AS n_accounts,
       coalesce(len([n FOR n IN digits IF n BETWEEN 9 AND 15]), 0)::INT AS n_phones
FROM (
    SELECT complaint_id, regexp_replace(text, '\+?\d([ -]?\d){15,}', '[ACCOUNT]', 'g') AS without_accounts,
           [length(translate(run, ' -', '')) FOR run IN regexp_extract_all(text, '\d([ -]?\d)*')] AS digits
    FROM complaints
)
