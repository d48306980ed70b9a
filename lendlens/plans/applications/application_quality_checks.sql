WITH once AS (SELECT DISTINCT * FROM applications),
cells AS (
    SELECT DISTINCT name, CASE WHEN cell NOT IN ('nan', '-nan', 'inf', '-inf') THEN cell END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM once) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
checks (check_name, violations) AS (
    SELECT 'repeated_rows', count(*) - count(DISTINCT application_id) FROM applications
    UNION ALL SELECT 'repeated_customers', count(*) - count(DISTINCT customer_id) FROM once
    UNION ALL SELECT 'age_range', count(*) FROM once WHERE age < 18 OR age > 100
    UNION ALL SELECT 'negative_income', count(*) FROM once
        WHERE isfinite(monthly_income_pln) AND monthly_income_pln < 0
    UNION ALL SELECT 'sentinel_income', count(*) FROM once
        WHERE isfinite(monthly_income_pln) AND monthly_income_pln >= 999999
    UNION ALL SELECT 'high_utilization', count(*) FROM once
        WHERE isfinite(credit_utilization) AND credit_utilization > 1.5
    UNION ALL SELECT 'constant_columns', (SELECT count(*) FROM (DESCRIBE applications)) - count(*)
        FROM (SELECT name FROM cells GROUP BY name HAVING count(*) > 1)
)
SELECT check_name, violations, violations = 0 AS passed FROM checks
