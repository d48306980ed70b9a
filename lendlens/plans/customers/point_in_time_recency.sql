SELECT decision_id, count(DISTINCT event_id) AS n_events, count(DISTINCT product) AS n_products,
       (decided_at::DATE - min(occurred_at)::DATE)::INT AS tenure_days,
       (decided_at::DATE - max(occurred_at)::DATE)::INT AS days_since_last
FROM credit_decisions AS d
LEFT JOIN product_events AS e ON d.customer_id = e.customer_id AND occurred_at < decided_at
GROUP BY decision_id, decided_at
