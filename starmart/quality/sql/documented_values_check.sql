WITH cells (column_name, cell, documented) AS (
    SELECT 'segment', segment, segment IN ('Consumer', 'Corporate', 'Home Office') FROM dim_customer
    UNION ALL
    SELECT 'category', category, category IN ('Furniture', 'Office Supplies', 'Technology')
    FROM dim_product
    UNION ALL
    SELECT 'region', region, region IN ('East', 'West', 'Central', 'South') FROM dim_geography
    UNION ALL
    SELECT 'ship_mode', ship_mode,
        ship_mode IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')
    FROM dim_ship_mode
    UNION ALL
    SELECT 'recommendation_type', recommendation_type,
        recommendation_type IN ('description', 'use_case', 'market_segment')
    FROM dim_product_recommendations
    UNION ALL
    SELECT 'discount', discount::VARCHAR, discount BETWEEN 0 AND 0.8 FROM fact_order_lines
)
SELECT column_name, count(cell) AS rows_checked, count(*) FILTER (NOT documented) AS rows_outside,
    count(DISTINCT cell) FILTER (NOT documented) AS values_outside
FROM (
    SELECT unnest(['segment', 'category', 'region', 'ship_mode', 'recommendation_type', 'discount'])
        AS column_name
)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
