WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, product FROM product_events WHERE customer_id IS NOT NULL AND product IS NOT NULL
),
customers AS (SELECT count(DISTINCT customer_id) AS total FROM used),
holders (items, customer_id) AS (
    SELECT DISTINCT []::VARCHAR[], customer_id FROM used
    UNION ALL
    SELECT list_append(items, product), customer_id
    FROM holders JOIN used USING (customer_id), customers
    WHERE len(items) = 0 OR product > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, product) >= greatest(200, 3 * total)
),
frequent AS (SELECT items, count(*) AS n FROM holders WHERE len(items) > 0 GROUP BY items)
SELECT array_to_string(own.items, ' + ') AS itemset, len(own.items)::INT AS n_items, own.n AS n_baskets,
       own.n / (SELECT total FROM customers) AS support, count(*) FILTER (larger.n = own.n) = 0 AS is_closed,
       count(larger.n) = 0 AS is_maximal
FROM frequent AS own
LEFT JOIN frequent AS larger ON len(larger.items) > len(own.items) AND list_has_all(larger.items, own.items)
GROUP BY own.items, own.n
