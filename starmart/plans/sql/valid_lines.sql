-- The valid feed lines, typed, and numbered in feed order.
SELECT * REPLACE (
        order_day AS order_date, ship_day AS ship_date, sales_value AS sales,
        quantity_value AS quantity, discount_value AS discount, profit_value AS profit
    ),
    row_number() OVER (ORDER BY batch_date, line_no) AS turn
FROM ({{typed_lines}})
WHERE row_id IS NOT NULL AND days_to_ship IS NOT NULL
    AND sales_value IS NOT NULL AND quantity_value IS NOT NULL
    AND discount_value IS NOT NULL AND profit_value IS NOT NULL
    AND order_id <> '' AND ship_mode <> '' AND customer_id <> '' AND customer_name <> ''
    AND segment <> '' AND country <> '' AND city <> '' AND state <> '' AND postal_code <> ''
    AND region <> '' AND product_id <> '' AND product_name <> '' AND category <> ''
    AND sub_category <> ''
