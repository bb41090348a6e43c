SELECT order_line_key, order_id, placed.full_date AS order_date, placed.year AS order_year,
    placed.week_of_year AS order_week, shipped.full_date AS ship_date,
    shipped.is_weekend AS ships_on_weekend, ship_mode, customer_id, customer_name, segment,
    product_id, product_name, category, sub_category, postal_code, city, state, region, country,
    sales, quantity, discount, profit, days_to_ship
FROM fact_order_lines
JOIN dim_date AS placed ON placed.date_key = order_date_key
JOIN dim_date AS shipped ON shipped.date_key = ship_date_key
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_geography USING (geography_key)
JOIN dim_ship_mode USING (ship_mode_key)
