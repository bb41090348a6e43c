WITH uses (column_name, shared_value, key, sales) AS (
    SELECT 'product_id', product_id, product_key, sales
    FROM dim_product LEFT JOIN fact_order_lines USING (product_key)
    UNION ALL
    SELECT 'product_name', product_name, product_key, sales
    FROM dim_product LEFT JOIN fact_order_lines USING (product_key)
    UNION ALL
    SELECT 'postal_code', postal_code, geography_key, sales
    FROM dim_geography LEFT JOIN fact_order_lines USING (geography_key)
)
SELECT column_name, shared_value, count(DISTINCT key) AS dimension_rows, count(sales) AS lines,
    coalesce(sum(sales), 0)::DECIMAL(22, 4) AS total_sales
FROM uses
GROUP BY ALL
HAVING dimension_rows > 1
