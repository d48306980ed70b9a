SELECT customer_id, date_trunc('month', occurred_at)::DATE AS month_start,
       string_agg(DISTINCT product, ' + ' ORDER BY product) AS basket, count(DISTINCT product)::INT AS n_items
FROM product_events
WHERE customer_id IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
