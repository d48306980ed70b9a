SELECT application_id, snapshot_id, month_start, if(isfinite(balance), balance, NULL) AS balance,
       if(isfinite(payment), payment, NULL) AS payment, days_past_due
FROM applications AS a LEFT JOIN customer_months AS m ON a.customer_id = m.customer_id AND known_at < applied_at
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY month_start DESC, known_at DESC, snapshot_id DESC) = 1
