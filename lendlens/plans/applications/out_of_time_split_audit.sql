WITH once AS (
    SELECT DISTINCT COLUMNS(lambda name: NOT regexp_matches(name, '_pln|_years|utilization|_income|delinquency')),
           if(isfinite(COLUMNS('_pln|_years|utilization|_income|delinquency')),
              COLUMNS('_pln|_years|utilization|_income|delinquency'), NULL)
    FROM applications
),
train AS (SELECT * EXCLUDE (application_id, applied_at) FROM once WHERE applied_at < '2025-07-01'),
test AS (SELECT * EXCLUDE (application_id, applied_at) FROM once WHERE applied_at >= '2025-07-01'),
amounts AS (
    SELECT application_id, applied_at < '2025-07-01' AS training, name, x
    FROM once UNPIVOT (x FOR name IN (monthly_income_pln, savings_balance_pln, debt_to_income, credit_utilization))
)
SELECT 'train_rows' AS metric, count(*) AS n FROM train
UNION ALL SELECT 'test_rows', count(*) FROM test
UNION ALL SELECT 'shared_customers', count(DISTINCT customer_id) FROM test SEMI JOIN train USING (customer_id)
UNION ALL SELECT 'shared_customer_rows', count(*) FROM test SEMI JOIN train USING (customer_id)
UNION ALL SELECT 'duplicate_rows', count(*) FROM test SEMI JOIN train ON test IS NOT DISTINCT FROM train
UNION ALL SELECT 'out_of_range_rows', count(DISTINCT application_id)
    FROM amounts
    JOIN (SELECT name, min(x) AS low, max(x) AS high FROM amounts WHERE training GROUP BY name) USING (name)
    WHERE x < low OR x > high
UNION ALL SELECT 'unseen_purpose_rows', count(test.purpose)
    FROM test ANTI JOIN train ON lower(trim(test.purpose, ' ')) = lower(trim(train.purpose, ' '))
UNION ALL SELECT 'unseen_broker_rows', count(test.broker)
    FROM test ANTI JOIN train ON lower(trim(test.broker, ' ')) = lower(trim(train.broker, ' '))
