WITH tidy AS (
    SELECT DISTINCT application_id, applied_at < '2025-07-01' AS training,
           lower(trim(housing, ' ')) AS home, lower(trim(region, ' ')) AS region,
           CASE WHEN isfinite(months_since_last_delinquency) THEN months_since_last_delinquency END AS delinquency,
           CASE WHEN isfinite(employment_length_years) THEN employment_length_years END AS employment,
           CASE WHEN isfinite(monthly_income_pln) THEN monthly_income_pln END AS income
    FROM applications
),
past AS (SELECT * FROM tidy WHERE training)
SELECT application_id,
       coalesce(delinquency, (SELECT avg(delinquency) FROM past)) AS months_since_last_delinquency,
       coalesce(employment, (SELECT median(employment) FROM past)) AS employment_length_years,
       coalesce(income, regional, (SELECT median(income) FROM past)) AS monthly_income_pln,
       coalesce(home, (
           SELECT home FROM past WHERE home IS NOT NULL GROUP BY home ORDER BY count(*) DESC, home LIMIT 1
       )) AS housing,
       (delinquency IS NULL)::INT AS delinquency_missing, (employment IS NULL)::INT AS employment_missing,
       (income IS NULL)::INT AS income_missing, (home IS NULL)::INT AS housing_missing
FROM tidy LEFT JOIN (SELECT region, median(income) AS regional FROM past GROUP BY region) USING (region)
