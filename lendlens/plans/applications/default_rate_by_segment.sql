WITH settled AS (
    SELECT defaulted, lower(trim(COLUMNS('^(housing|purpose|region|checking_status)$'), ' '))
    FROM (SELECT DISTINCT * FROM applications)
    WHERE defaulted IN (0, 1)
),
counts (dimension, level, n, bad) AS (
    SELECT dimension, level, count(*), sum(defaulted)
    FROM settled UNPIVOT INCLUDE NULLS (level FOR dimension IN (housing, purpose, region, checking_status))
    GROUP BY ALL
    UNION ALL SELECT 'segment', 'all', count(*), sum(defaulted) FROM settled
    UNION ALL SELECT 'segment', 'renter', count(*), sum(defaulted) FROM settled WHERE housing = 'rent'
    UNION ALL SELECT 'segment', 'no_checking', count(*), sum(defaulted) FROM settled WHERE checking_status = 'none'
    UNION ALL SELECT 'segment', 'renter_no_checking', count(*), sum(defaulted) FROM settled
        WHERE housing = 'rent' AND checking_status = 'none'
)
SELECT dimension, level, n, coalesce(bad, 0)::BIGINT AS n_bad, bad / n AS rate,
       sqrt(rate * (1 - rate) / n) AS std_error, (SELECT avg(defaulted) FROM settled) AS overall_rate
FROM counts
