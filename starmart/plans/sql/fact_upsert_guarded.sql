WITH keyed_lines AS (
    SELECT lines.*, customer_key, product_key, geography_key, ship_mode_key
    FROM ({{valid_lines}}) AS lines
    JOIN dim_customer USING (customer_id)
    JOIN dim_product USING (product_id, product_name)
    JOIN dim_geography USING (postal_code, city)
    JOIN dim_ship_mode USING (ship_mode)
    WHERE order_date_key IN (SELECT date_key FROM dim_date)
        AND ship_date_key IN (SELECT date_key FROM dim_date)
)
{{merged_fact}}
