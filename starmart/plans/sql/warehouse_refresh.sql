WITH products AS ({{dim_product_upsert}}),
notes AS (
    SELECT product_key, recommendation_type, source_url FROM dim_product_recommendations
    UNION
    SELECT product_key, recommendation_type, source_url
    FROM ({{note_entries}})
    WHERE known AND filled
),
activity AS (
    SELECT product_key, order_id, sales FROM ({{order_batch_load}})
    UNION ALL BY NAME
    SELECT product_key, source_url FROM notes
)
SELECT category, sub_category, count(DISTINCT product_key) AS products, count(sales) AS lines,
    count(DISTINCT order_id) AS orders, coalesce(sum(sales), 0)::DECIMAL(22, 4) AS total_sales,
    count(source_url) AS recommendations
FROM products LEFT JOIN activity USING (product_key)
GROUP BY ALL
