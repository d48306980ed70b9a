SELECT campaign, count(*) FILTER (responded IS NULL) AS n_pending,
       count(responded) FILTER (treated) AS n_treated, count(responded) FILTER (NOT treated) AS n_control,
       avg(responded::INT) FILTER (treated) AS treated_rate, avg(responded::INT) FILTER (NOT treated) AS control_rate,
       treated_rate - control_rate AS uplift
FROM (
    SELECT * FROM campaign_contacts
    QUALIFY row_number() OVER (PARTITION BY campaign, customer_id ORDER BY assigned_at, contact_id) = 1
)
GROUP BY campaign
