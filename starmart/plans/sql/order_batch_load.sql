WITH keyed_lines AS (
    SELECT lines.*, customer_key, product_key, geography_key, ship_mode_key
    FROM ({{valid_lines}}) AS lines
    JOIN ({{dim_customer_upsert}}) USING (customer_id)
    JOIN ({{dim_product_upsert}}) USING (product_id, product_name)
    JOIN ({{dim_geography_upsert}}) USING (postal_code, city)
    JOIN ({{dim_ship_mode_load}}) USING (ship_mode)
)
{{merged_fact}}
