WITH cells AS (
    SELECT feature, defaulted AS y, CASE WHEN isfinite(raw) THEN raw END AS x,
           avg(x) OVER (PARTITION BY feature) AS fill
    FROM (SELECT DISTINCT * FROM applications)
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (months_since_last_delinquency, employment_length_years))
    WHERE defaulted IN (0, 1)
)
SELECT feature, any_value(fill) AS fill_value,
       count(*) FILTER (x IS NULL) AS n_filled, avg(y) FILTER (x IS NULL) AS bad_rate_filled,
       count(*) FILTER (abs(x - fill) < 5) AS n_near, avg(y) FILTER (abs(x - fill) < 5) AS bad_rate_near,
       nullif(corr(coalesce(x, fill), y), 'nan') AS corr_filled, nullif(corr((x IS NULL)::INT, y), 'nan') AS corr_flag
FROM cells
GROUP BY feature
