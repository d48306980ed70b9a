WITH texts AS (
    SELECT complaint_id, category, received_at >= '2025-07-01' AS later,
           regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words
    FROM complaints
),
training AS (SELECT * FROM texts WHERE NOT later AND category IS NOT NULL),
uses AS (SELECT category, term, count(*) AS n FROM (SELECT category, unnest(words) AS term FROM training) GROUP BY ALL),
classes AS (
    SELECT category, ln(count(*) / (SELECT count(*) FROM training)) AS log_prior,
           coalesce(sum(len(words)), 0) + (SELECT count(DISTINCT term) FROM uses) AS smoothed_total
    FROM training
    GROUP BY category
),
evidence AS (
    SELECT complaint_id, classes.category, log_prior AS part FROM texts, classes WHERE later
    UNION ALL
    SELECT complaint_id, category, ln((coalesce(n, 0) + 1) / smoothed_total)
    FROM (SELECT complaint_id, unnest(words) AS term FROM texts WHERE later)
    CROSS JOIN classes
    LEFT JOIN uses USING (category, term)
    WHERE term IN (SELECT term FROM uses)
),
scores AS (
    SELECT complaint_id, category, sum(part) - max(sum(part)) OVER (PARTITION BY complaint_id) AS behind
    FROM evidence
    GROUP BY complaint_id, category
)
SELECT complaint_id, first(category ORDER BY behind DESC, category) AS predicted, 1 / sum(exp(behind)) AS confidence
FROM scores
GROUP BY complaint_id
