WITH RECURSIVE taken_up AS (
    SELECT customer_id, product, min(occurred_at) AS first_used
    FROM product_events
    WHERE customer_id IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
),
customers AS (SELECT count(DISTINCT customer_id) AS total FROM taken_up),
followers (items, customer_id, reached_at) AS (
    SELECT DISTINCT []::VARCHAR[], customer_id, '-infinity'::TIMESTAMP FROM taken_up
    UNION ALL
    SELECT list_append(items, product), customer_id, first_used
    FROM followers JOIN taken_up USING (customer_id), customers
    WHERE first_used > reached_at
    QUALIFY 100 * count(*) OVER (PARTITION BY items, product) >= greatest(200, 3 * total)
)
SELECT array_to_string(items, ' > ') AS pattern, len(items)::INT AS n_items, count(*) AS n_customers,
       n_customers / (SELECT total FROM customers) AS support
FROM followers
WHERE len(items) >= 2
GROUP BY items
