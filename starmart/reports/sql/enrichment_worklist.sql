WITH sold AS (
    SELECT product_key, sum(sales)::DECIMAL(22, 4) AS total_sales FROM fact_order_lines GROUP BY ALL
),
covered AS (
    SELECT product_key, list(recommendation_type) AS kinds
    FROM dim_product_recommendations
    GROUP BY ALL
)
SELECT product_key, product_name,
    array_to_string([
        kind FOR kind IN ['description', 'use_case', 'market_segment']
        IF list_contains(kinds, kind) IS NOT TRUE
    ], ',') AS missing_types,
    total_sales, row_number() OVER (ORDER BY total_sales DESC, product_key) AS priority
FROM dim_product JOIN sold USING (product_key) LEFT JOIN covered USING (product_key)
WHERE missing_types <> ''
