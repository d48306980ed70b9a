SELECT term, count(*) AS n_occurrences, count(DISTINCT complaint_id) AS n_docs,
       ln((1 + (SELECT count(*) FROM complaints)) / (1 + n_docs)) + 1 AS idf,
       row_number() OVER (ORDER BY count(*) DESC, term) AS frequency_rank
FROM (SELECT complaint_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM complaints)
GROUP BY term
