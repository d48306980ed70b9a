WITH priced AS (
    SELECT DISTINCT application_id, credit_utilization,
           CASE WHEN loan_term_months > 0 AND isfinite(loan_amount_pln)
                THEN loan_amount_pln / loan_term_months * (1 + 0.06::DOUBLE * loan_term_months / 12) END AS instalment,
           CASE WHEN isfinite(monthly_income_pln)
                THEN (instalment + 300 * num_existing_loans) / greatest(monthly_income_pln, 800) END AS ratio
    FROM applications
)
SELECT application_id, instalment, CASE WHEN ratio IS NOT NULL THEN least(greatest(ratio, 0), 3) END AS burden,
       if(round(burden, 9) > 0.5 OR (isfinite(credit_utilization) AND credit_utilization > 0.9), 'reject', 'accept')
           AS decision
FROM priced
