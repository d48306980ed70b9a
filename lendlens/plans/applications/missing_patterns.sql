WITH gaps AS (
    SELECT coalesce(list(name ORDER BY name) FILTER (cell IS NULL OR cell IN ('nan', '-nan', 'inf', '-inf')), [])
        AS names
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM applications)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (application_id))))
    GROUP BY application_id
)
SELECT coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INT AS n_columns, count(*) AS n,
       n / (SELECT count(*) FROM gaps) AS share
FROM gaps
GROUP BY names
