WITH panel AS (
    SELECT * FROM customer_months
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY known_at DESC, snapshot_id DESC) = 1
)
SELECT customer_id, month_start, snapshot_id,
       CASE WHEN EXISTS (
                SELECT 1 FROM panel AS later
                WHERE later.customer_id = panel.customer_id AND later.defaulted = 1
                  AND date_diff('month', panel.month_start, later.month_start) BETWEEN 1 AND 12
            ) THEN 1
            WHEN date_diff('month', month_start, (SELECT max(month_start) FROM customer_months)) >= 12 THEN 0
       END AS defaults_next_year
FROM panel
