WITH usable AS (
    SELECT DISTINCT application_id, defaulted, age, loan_amount_pln AS amount, credit_utilization AS used,
           debt_to_income AS debt, lower(trim(housing, ' ')) AS home, lower(trim(purpose, ' ')) AS aim
    FROM applications
    WHERE isfinite(age + loan_amount_pln + credit_utilization + debt_to_income)
      AND housing IS NOT NULL AND purpose IS NOT NULL
),
spans AS (
    SELECT coalesce(nullif(max(COLUMNS('age|amount|used|debt')) - min(COLUMNS('age|amount|used|debt')), 0), 1)
    FROM usable
),
pairs AS (
    SELECT a.application_id, b.application_id AS neighbour_id,
           (abs(a.age - b.age) / spans.age + abs(a.amount - b.amount) / spans.amount
            + abs(a.used - b.used) / spans.used + abs(a.debt - b.debt) / spans.debt
            + (a.home <> b.home)::INT + (a.aim <> b.aim)::INT) / 6 AS distance
    FROM usable AS a, usable AS b, spans
    WHERE a.defaulted IS NULL AND b.defaulted IN (0, 1)
)
SELECT application_id,
       row_number() OVER (PARTITION BY application_id ORDER BY distance, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
