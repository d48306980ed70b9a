-- A set of products is a bit mask over the product names in sorted order.
WITH flags AS (
    SELECT customer_id, product, held, 1 << (dense_rank() OVER (ORDER BY product) - 1) AS flag
    FROM product_holdings UNPIVOT INCLUDE NULLS (held FOR product IN (COLUMNS(* EXCLUDE (customer_id))))
),
baskets AS (SELECT customer_id, bit_or(if(held, flag, 0)) AS basket FROM flags GROUP BY customer_id),
itemsets AS (
    SELECT mask, string_agg(product, ' + ' ORDER BY product) AS name,
           (SELECT count(*) FROM baskets WHERE basket & mask = mask) AS n
    FROM range(1, 1024) AS masks(mask) JOIN (SELECT DISTINCT product, flag FROM flags) ON mask & flag > 0
    GROUP BY mask
),
rules AS (
    SELECT a.name AS antecedent, b.name AS consequent, a.mask AS given, b.mask AS implied, a.n AS n_a, b.n AS n_b,
           ab.n AS n_both, (SELECT count(*) FROM baskets) AS total
    FROM itemsets AS a
    JOIN itemsets AS b ON a.mask & b.mask = 0
    JOIN itemsets AS ab ON ab.mask = a.mask | b.mask
    WHERE ab.n > 0 AND 10 * ab.n >= 3 * a.n
)
SELECT antecedent, consequent, n_both, n_both / total AS support, n_both / n_a AS confidence,
       confidence / (n_b / total) AS lift, support - (n_a / total) * (n_b / total) AS leverage,
       (1 - n_b / total) / nullif(1 - confidence, 0) AS conviction
FROM rules
WHERE 100 * n_both >= 3 * total
