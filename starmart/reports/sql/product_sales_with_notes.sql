WITH sold AS (
    SELECT product_key, sum(sales) AS sales, sum(profit) AS profit FROM fact_order_lines GROUP BY ALL
),
notes AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_key, recommendation_type
        ORDER BY recommendation_date DESC, recommendation_key DESC
    ) = 1 AS latest
    FROM dim_product_recommendations
)
SELECT product_key, product_name, coalesce(sales, 0)::DECIMAL(22, 4) AS total_sales,
    coalesce(profit, 0)::DECIMAL(22, 4) AS total_profit, count(latest) AS recommendations,
    max(recommendation_text) FILTER (latest AND recommendation_type = 'description') AS description,
    max(recommendation_text) FILTER (latest AND recommendation_type = 'use_case') AS use_case,
    max(recommendation_text) FILTER (latest AND recommendation_type = 'market_segment')
        AS market_segment
FROM dim_product LEFT JOIN sold USING (product_key) LEFT JOIN notes USING (product_key)
GROUP BY ALL
