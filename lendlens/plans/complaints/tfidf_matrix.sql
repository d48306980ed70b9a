WITH counts AS (
    SELECT complaint_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS holders
    FROM (
        SELECT complaint_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM (SELECT complaint_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words FROM complaints)
    )
    GROUP BY complaint_id, term
),
weighted AS (
    SELECT *, n * (ln((1 + (SELECT count(*) FROM complaints)) / (1 + holders)) + 1) AS raw
    FROM counts
    WHERE holders >= 3
)
SELECT complaint_id, term, n, raw / sqrt(sum(raw * raw) OVER (PARTITION BY complaint_id)) AS weight FROM weighted
