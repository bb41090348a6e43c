SELECT line_no, order_day AS order_date, ship_day AS ship_date, order_date_key, ship_date_key,
    days_to_ship, sales_value AS sales, quantity_value AS quantity, discount_value AS discount,
    profit_value AS profit
FROM ({{typed_lines}})
