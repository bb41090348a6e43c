WITH lines AS (
    SELECT * FROM ({{valid_lines}}) WHERE batch_date = (SELECT max(batch_date) FROM order_feed)
),
submitted AS (
    SELECT 'dim_date' AS table_name, full_date IS NULL AS is_new, false AS differs
    FROM (SELECT order_date_key AS date_key FROM lines UNION SELECT ship_date_key FROM lines)
    LEFT JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_ship_mode', ship_mode_key IS NULL, false
    FROM (SELECT DISTINCT ship_mode FROM lines) LEFT JOIN dim_ship_mode USING (ship_mode)
    UNION ALL
    SELECT 'dim_customer', customer_key IS NULL,
        (l.customer_name, l.segment) <> (d.customer_name, d.segment)
    FROM (SELECT DISTINCT ON (customer_id) * FROM lines ORDER BY line_no) AS l
    LEFT JOIN dim_customer AS d USING (customer_id)
    UNION ALL
    SELECT 'dim_product', product_key IS NULL,
        (l.category, l.sub_category) <> (d.category, d.sub_category)
    FROM (SELECT DISTINCT ON (product_id, product_name) * FROM lines ORDER BY line_no) AS l
    LEFT JOIN dim_product AS d USING (product_id, product_name)
    UNION ALL
    SELECT 'dim_geography', geography_key IS NULL,
        (l.state, l.region, l.country) <> (d.state, d.region, d.country)
    FROM (SELECT DISTINCT ON (postal_code, city) * FROM lines ORDER BY line_no) AS l
    LEFT JOIN dim_geography AS d USING (postal_code, city)
    UNION ALL
    SELECT 'fact_order_lines', order_line_key IS NULL,
        (l.order_id, l.order_date_key, l.ship_date_key, c.customer_key, p.product_key,
         g.geography_key, m.ship_mode_key, l.sales, l.quantity, l.discount, l.profit, l.days_to_ship)
        IS DISTINCT FROM
        (f.order_id, f.order_date_key, f.ship_date_key, f.customer_key, f.product_key,
         f.geography_key, f.ship_mode_key, f.sales, f.quantity, f.discount, f.profit, f.days_to_ship)
    FROM (SELECT DISTINCT ON (row_id) * FROM lines ORDER BY line_no DESC) AS l
    LEFT JOIN dim_customer AS c USING (customer_id)
    LEFT JOIN dim_product AS p USING (product_id, product_name)
    LEFT JOIN dim_geography AS g USING (postal_code, city)
    LEFT JOIN dim_ship_mode AS m USING (ship_mode)
    LEFT JOIN fact_order_lines AS f ON source_row_id = row_id
),
sizes (table_name, stored) AS (
    SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'fact_order_lines', count(*) FROM fact_order_lines
),
first_run AS (
    SELECT table_name,
        count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (NOT is_new AND differs) AS changed,
        count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
        stored + count(*) FILTER (is_new) AS rows_after
    FROM sizes LEFT JOIN submitted USING (table_name)
    GROUP BY table_name, stored
)
SELECT 1 AS run_no, * FROM first_run
UNION ALL
SELECT 2, table_name, 0, 0, inserted + changed + unchanged, rows_after FROM first_run
