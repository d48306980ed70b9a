WITH folded AS (
    SELECT DISTINCT application_id, broker, defaulted,
           CASE WHEN applied_at < '2025-07-01' AND defaulted IN (0, 1) THEN ((customer_id % 5 + 5) % 5)::INT END AS fold
    FROM applications
),
training AS (
    SELECT broker, fold, count(*) AS n, sum(defaulted) AS bad FROM folded WHERE fold IS NOT NULL GROUP BY ALL
)
SELECT application_id, fold, own.n::BIGINT AS n_evidence, (own.bad + 20 * prior) / (own.n + 20) AS encoding
FROM folded,
LATERAL (SELECT sum(bad) / sum(n) AS prior FROM training WHERE training.fold IS DISTINCT FROM folded.fold),
LATERAL (
    SELECT coalesce(sum(n), 0) AS n, coalesce(sum(bad), 0) AS bad
    FROM training
    WHERE training.fold IS DISTINCT FROM folded.fold AND training.broker IS NOT DISTINCT FROM folded.broker
) AS own
