WITH places AS ({{dim_geography_upsert}}),
products AS ({{dim_product_upsert}}),
states AS (
    SELECT 'stored' AS phase, order_date_key, region, category, sales
    FROM fact_order_lines
    LEFT JOIN dim_geography USING (geography_key) LEFT JOIN dim_product USING (product_key)
    UNION ALL
    SELECT phase, order_date_key, region, category, sales
    FROM (
        SELECT 'regrouped' AS phase, * FROM fact_order_lines
        UNION ALL
        SELECT if(source_row_id IN (SELECT source_row_id FROM fact_order_lines), 'kept', 'new'), *
        FROM ({{order_batch_load}})
    )
    LEFT JOIN places USING (geography_key) LEFT JOIN products USING (product_key)
)
SELECT
    floor(order_date_key / 10000)::INTEGER AS order_year, region, category,
    sum(if(phase = 'stored', sales, 0))::DECIMAL(22, 4) AS sales_before,
    sum(CASE phase WHEN 'regrouped' THEN sales WHEN 'stored' THEN -sales ELSE 0 END)::DECIMAL(22, 4)
        AS reclassified,
    sum(CASE phase WHEN 'kept' THEN sales WHEN 'regrouped' THEN -sales ELSE 0 END)::DECIMAL(22, 4)
        AS corrected,
    sum(if(phase = 'new', sales, 0))::DECIMAL(22, 4) AS added,
    sum(if(phase IN ('kept', 'new'), sales, 0))::DECIMAL(22, 4) AS sales_after
FROM states GROUP BY ALL
