-- The streamed fact but for order_line_key, whose new values depend on the order of arrival.
SELECT source_row_id, order_id, order_date_key, ship_date_key, customer_id, segment, product_id,
    product_name, sub_category, postal_code, city, region, ship_mode, sales, quantity, discount,
    profit
FROM ({{order_batch_load}})
LEFT JOIN ({{dim_customer_upsert}}) USING (customer_key)
LEFT JOIN ({{dim_product_upsert}}) USING (product_key)
LEFT JOIN ({{dim_geography_upsert}}) USING (geography_key)
LEFT JOIN ({{dim_ship_mode_load}}) USING (ship_mode_key)
