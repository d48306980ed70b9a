WITH used AS (
    SELECT DISTINCT date_trunc('quarter', occurred_at)::DATE AS quarter_start, customer_id,
           coalesce(product_catalog.family, 'unlisted') AS name
    FROM product_events LEFT JOIN product_catalog USING (product)
    WHERE customer_id IS NOT NULL AND product IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY quarter_start, name) AS n,
           count(DISTINCT customer_id) OVER (PARTITION BY quarter_start) AS total
    FROM used
)
SELECT quarter_start, a.name AS antecedent, b.name AS consequent, count(*) AS n_both, n_both / total AS support,
       n_both / a.n AS confidence, confidence / (b.n / total) AS lift
FROM counted AS a JOIN counted AS b USING (quarter_start, customer_id, total)
WHERE a.name <> b.name
GROUP BY quarter_start, a.name, b.name, a.n, b.n, total
HAVING 100 * n_both >= 3 * total AND 10 * n_both >= 3 * a.n
