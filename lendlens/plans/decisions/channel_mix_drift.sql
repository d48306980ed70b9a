WITH counts AS (
    SELECT date_trunc('month', decided_at)::DATE AS month_start, channel, count(DISTINCT decision_id) AS n
    FROM credit_decisions
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY month_start) AS share,
       sum(if(month_start < '2024-07-01', n, 0)) OVER (PARTITION BY channel)
           / sum(n) FILTER (month_start < '2024-07-01') OVER () AS baseline_share,
       share - baseline_share AS share_shift
FROM counts
