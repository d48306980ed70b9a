WITH panel AS (
    SELECT * FROM customer_months
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY known_at DESC, snapshot_id DESC) = 1
)
SELECT customer_id, count(*) AS n_months, min(month_start) AS first_month, max(month_start) AS last_month,
       avg(balance) FILTER (isfinite(balance)) AS mean_balance,
       sum(payment) FILTER (isfinite(payment)) AS total_payment, max(days_past_due) AS max_days_past_due,
       count(*) FILTER (defaulted = 1) AS n_bad_months, max(defaulted) AS ever_defaulted
FROM panel
GROUP BY customer_id
