WITH weeks AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, desk, count(*) AS n,
           avg(if(desk_confidence >= 0.6 AND NOT isnan(desk_confidence), 0, 1)) AS low_share
    FROM complaints
    WHERE logged_at <= received_at + INTERVAL 48 HOURS
    GROUP BY ALL
),
baseline AS (SELECT desk AS usual_desk, count(*) AS usual FROM complaints WHERE received_at < '2024-07-01' GROUP BY ALL)
SELECT week_start, desk, n, n / sum(n) OVER (PARTITION BY week_start) AS share, low_share,
       coalesce(usual, 0) / total AS baseline_share, share - baseline_share AS share_shift
FROM weeks LEFT JOIN baseline ON desk IS NOT DISTINCT FROM usual_desk, (SELECT sum(usual) AS total FROM baseline)
