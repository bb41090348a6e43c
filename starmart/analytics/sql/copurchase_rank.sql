WITH RECURSIVE items AS (SELECT DISTINCT order_id, product_key FROM fact_order_lines),
links AS (
    SELECT a.product_key, b.product_key AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_key) AS share
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_key <> b.product_key
    GROUP BY a.product_key, b.product_key
),
products AS (SELECT product_key, count(*) AS neighbours FROM links GROUP BY ALL),
scores AS (
    SELECT 0 AS step, product_key, 1 / count(*) OVER () AS score FROM products
    UNION ALL
    SELECT step + 1, other, 0.15 / (SELECT count(*) FROM products) + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_key)
    WHERE step < 10
    GROUP BY step, other
)
SELECT product_key, neighbours, score FROM products JOIN scores USING (product_key) WHERE step = 10
