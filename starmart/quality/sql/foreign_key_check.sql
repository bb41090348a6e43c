WITH children (child_table, child_column, key) AS (
    SELECT 'fact_order_lines', name, key
    FROM fact_order_lines UNPIVOT (key FOR name IN (
        order_date_key, ship_date_key, customer_key, product_key, geography_key, ship_mode_key
    ))
    UNION ALL
    SELECT 'dim_product_recommendations', 'product_key', product_key FROM dim_product_recommendations
    UNION ALL
    SELECT 'product_notes', 'product_key', product_key FROM product_notes
),
parents (parent_table, key) AS (
    SELECT 'dim_date', date_key FROM dim_date
    UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_geography', geography_key FROM dim_geography
    UNION ALL SELECT 'dim_ship_mode', ship_mode_key FROM dim_ship_mode
),
links (child_table, child_column, parent_table) AS (
    VALUES ('fact_order_lines', 'order_date_key', 'dim_date'),
        ('fact_order_lines', 'ship_date_key', 'dim_date'),
        ('fact_order_lines', 'customer_key', 'dim_customer'),
        ('fact_order_lines', 'product_key', 'dim_product'),
        ('fact_order_lines', 'geography_key', 'dim_geography'),
        ('fact_order_lines', 'ship_mode_key', 'dim_ship_mode'),
        ('dim_product_recommendations', 'product_key', 'dim_product'),
        ('product_notes', 'product_key', 'dim_product')
),
used AS (
    SELECT l.*, count(c.key) AS rows_checked, count(c.key) - count(p.key) AS orphan_rows,
        count(DISTINCT c.key) - count(DISTINCT p.key) AS orphan_keys,
        count(DISTINCT p.key) AS used_keys
    FROM links AS l
    LEFT JOIN children AS c USING (child_table, child_column)
    LEFT JOIN parents AS p ON p.parent_table = l.parent_table AND p.key = c.key
    GROUP BY ALL
)
SELECT * EXCLUDE (used_keys),
    (SELECT count(*) FROM parents WHERE parent_table = used.parent_table) - used_keys
        AS unused_parent_rows,
    orphan_rows = 0 AS passed
FROM used
