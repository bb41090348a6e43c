WITH customers AS ({{dim_customer_upsert}}),
products AS ({{dim_product_upsert}}),
places AS ({{dim_geography_upsert}}),
others AS (
    SELECT lines.*, customer_key, product_key, geography_key, ship_mode_key
    FROM ({{valid_lines}}) AS lines
    JOIN customers USING (customer_id)
    JOIN products USING (product_id, product_name)
    JOIN places USING (postal_code, city)
    JOIN ({{dim_ship_mode_load}}) USING (ship_mode)
    WHERE batch_date <> (
        SELECT min(batch_date)
        FROM (SELECT DISTINCT batch_date FROM order_feed ORDER BY batch_date DESC LIMIT 2)
    )
),
fact AS (
    FROM fact_order_lines ANTI JOIN others ON row_id = source_row_id
    UNION ALL
    SELECT
        order_line_key, row_id, order_id, order_date_key, ship_date_key, customer_key, product_key,
        geography_key, ship_mode_key, sales, quantity, discount, profit, days_to_ship
    FROM others
    JOIN (SELECT order_line_key, source_row_id AS row_id FROM ({{order_batch_load}})) USING (row_id)
    QUALIFY turn = max(turn) OVER (PARTITION BY row_id)
),
-- Per dimension row, the other batches come first, then the stored row, then the row as loaded.
claims AS (
    SELECT 1 AS precedence, batch_date, line_no, customer_key, segment, product_key, sub_category,
        geography_key, region
    FROM others
    UNION ALL BY NAME SELECT 2 AS precedence, customer_key, segment FROM dim_customer
    UNION ALL BY NAME SELECT 2 AS precedence, product_key, sub_category FROM dim_product
    UNION ALL BY NAME SELECT 2 AS precedence, geography_key, region FROM dim_geography
    UNION ALL BY NAME SELECT 3 AS precedence, customer_key, segment FROM customers
    UNION ALL BY NAME SELECT 3 AS precedence, product_key, sub_category FROM products
    UNION ALL BY NAME SELECT 3 AS precedence, geography_key, region FROM places
),
ranked AS (SELECT *, row_number() OVER (ORDER BY precedence, batch_date DESC, line_no) AS n FROM claims)
SELECT fact.*, segment, sub_category, region
FROM fact
LEFT JOIN (SELECT customer_key, arg_min(segment, n) AS segment FROM ranked GROUP BY 1) AS c
    ON c.customer_key = fact.customer_key
LEFT JOIN (SELECT product_key, arg_min(sub_category, n) AS sub_category FROM ranked GROUP BY 1) AS p
    ON p.product_key = fact.product_key
LEFT JOIN (SELECT geography_key, arg_min(region, n) AS region FROM ranked GROUP BY 1) AS g
    ON g.geography_key = fact.geography_key
