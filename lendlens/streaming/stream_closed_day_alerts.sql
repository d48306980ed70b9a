WITH scored AS (
    SELECT DISTINCT *, (champion_pd >= 0.26)::INT AS declined FROM credit_decisions
    WHERE isfinite(champion_pd) AND champion_pd BETWEEN 0 AND 1
), timely AS (
    SELECT * FROM scored WHERE logged_at >= decided_at AND logged_at < decided_at + INTERVAL 48 HOUR
), days AS (
    SELECT decided_at::DATE AS decision_date, channel, count(*) AS n, avg(declined) AS decline_rate
    FROM timely WHERE decided_at::DATE + INTERVAL 72 HOUR <= (SELECT max(decided_at) FROM timely) GROUP BY ALL
), baseline AS (
    SELECT channel, avg(declined) AS b FROM scored WHERE decided_at < '2024-07-01' GROUP BY ALL
)
SELECT days.*, b AS baseline_rate, coalesce(abs(decline_rate - b) > 2 * sqrt(b * (1 - b) / n) + 1e-9, false) AS alert
FROM days LEFT JOIN baseline ON days.channel IS NOT DISTINCT FROM baseline.channel
