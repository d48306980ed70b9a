WITH dated AS (SELECT complaint_id, date_trunc('month', received_at)::DATE AS month_start, text FROM complaints),
uses AS (
    SELECT month_start, term, count(*) AS n, count(DISTINCT complaint_id) AS holders,
           min(month_start) OVER (PARTITION BY term) AS debut
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM dated)
    GROUP BY month_start, term
)
SELECT month_start, n_docs, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n) FILTER (debut >= '2025-01-01'), 0)::BIGINT AS n_unknown,
       n_unknown / nullif(n_tokens, 0) AS unknown_share, count(*) FILTER (debut = month_start) AS n_new_terms,
       first(term ORDER BY holders DESC, term) FILTER (debut >= '2025-01-01') AS top_unknown
FROM (SELECT month_start, count(*) AS n_docs FROM dated GROUP BY month_start) LEFT JOIN uses USING (month_start)
WHERE month_start >= '2025-01-01'
GROUP BY month_start, n_docs
