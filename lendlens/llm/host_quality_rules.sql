WITH split AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM split
), repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), signals AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, count_if(failed) AS failures FROM signals WHERE host IS NOT NULL GROUP BY host
), priors AS (
    SELECT 1 / (1 + exp(-place / 50)) AS mean, 2 * pow(500, step / 60) AS strength, step,
           mean * strength AS alpha, strength - alpha AS beta
    FROM range(-600, 601) AS places(place), range(61) AS steps(step)
), prior AS (
    SELECT mean, if(count(*) > 1, strength, 0) AS strength FROM priors, hosts GROUP BY mean, priors.strength, step
    ORDER BY sum(lgamma(alpha + failures) - lgamma(alpha) + lgamma(beta + docs - failures) - lgamma(beta)
                 - lgamma(priors.strength + docs) + lgamma(priors.strength)) + 1e-4 * step DESC
    LIMIT 1
), rates AS (
    SELECT host, (failures + strength * mean) / (docs + strength) AS host_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept,
       host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM signals LEFT JOIN rates USING (host)
