WITH faults AS (
    SELECT line_no, batch_date, row_id, string_split(CASE
        WHEN row_id IS NULL THEN 'missing row_id'
        WHEN coalesce(order_id, '') = '' THEN 'missing order_id'
        WHEN coalesce(order_date, '') = '' THEN 'missing order_date'
        WHEN coalesce(ship_date, '') = '' THEN 'missing ship_date'
        WHEN coalesce(ship_mode, '') = '' THEN 'missing ship_mode'
        WHEN coalesce(customer_id, '') = '' THEN 'missing customer_id'
        WHEN coalesce(customer_name, '') = '' THEN 'missing customer_name'
        WHEN coalesce(segment, '') = '' THEN 'missing segment'
        WHEN coalesce(country, '') = '' THEN 'missing country'
        WHEN coalesce(city, '') = '' THEN 'missing city'
        WHEN coalesce(state, '') = '' THEN 'missing state'
        WHEN coalesce(postal_code, '') = '' THEN 'missing postal_code'
        WHEN coalesce(region, '') = '' THEN 'missing region'
        WHEN coalesce(product_id, '') = '' THEN 'missing product_id'
        WHEN coalesce(product_name, '') = '' THEN 'missing product_name'
        WHEN coalesce(category, '') = '' THEN 'missing category'
        WHEN coalesce(sub_category, '') = '' THEN 'missing sub_category'
        WHEN coalesce(sales, '') = '' THEN 'missing sales'
        WHEN coalesce(quantity, '') = '' THEN 'missing quantity'
        WHEN coalesce(discount, '') = '' THEN 'missing discount'
        WHEN coalesce(profit, '') = '' THEN 'missing profit'
        WHEN order_day IS NULL THEN 'bad_date order_date'
        WHEN ship_day IS NULL THEN 'bad_date ship_date'
        WHEN sales_number IS NULL THEN 'bad_number sales'
        WHEN quantity_number IS NULL THEN 'bad_number quantity'
        WHEN discount_number IS NULL THEN 'bad_number discount'
        WHEN profit_number IS NULL THEN 'bad_number profit'
        WHEN sales_value IS NULL THEN 'overflow sales'
        WHEN quantity_value IS NULL THEN 'overflow quantity'
        WHEN discount_value IS NULL THEN 'overflow discount'
        WHEN profit_value IS NULL THEN 'overflow profit'
        WHEN days_to_ship IS NULL THEN 'overflow days_to_ship'
    END, ' ') AS fault
    FROM ({{typed_lines}})
)
SELECT line_no, batch_date, row_id, fault[1] AS reason, fault[2] AS column_name
FROM faults
WHERE fault IS NOT NULL
