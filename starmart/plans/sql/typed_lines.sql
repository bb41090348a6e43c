-- Every feed line, with its dates and measures typed beside the raw cells.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') AND order_date NOT LIKE '%0000'
             THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day,
        CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}') AND ship_date NOT LIKE '%0000'
             THEN try_strptime(ship_date, '%m/%d/%Y')::DATE END AS ship_day,
        nullif(regexp_extract(sales, '^-?\d+(\.\d+)?$'), '') AS sales_number,
        nullif(regexp_extract(quantity, '^-?\d+(\.\d+)?$'), '') AS quantity_number,
        nullif(regexp_extract(discount, '^-?\d+(\.\d+)?$'), '') AS discount_number,
        nullif(regexp_extract(profit, '^-?\d+(\.\d+)?$'), '') AS profit_number
    FROM order_feed
)
SELECT *,
    strftime(order_day, '%Y%m%d')::BIGINT AS order_date_key,
    strftime(ship_day, '%Y%m%d')::BIGINT AS ship_date_key,
    try_cast(ship_day - order_day AS SMALLINT) AS days_to_ship,
    try_cast(try_cast(sales_number AS DECIMAL(30, 4)) AS DECIMAL(12, 4)) AS sales_value,
    try_cast(split_part(quantity_number, '.', 1) AS SMALLINT) AS quantity_value,
    try_cast(try_cast(discount_number AS DECIMAL(30, 4)) AS DECIMAL(5, 4)) AS discount_value,
    try_cast(try_cast(profit_number AS DECIMAL(30, 4)) AS DECIMAL(12, 4)) AS profit_value
FROM parsed
