SELECT order_id, arg_min(customer_key, source_row_id) AS customer_key,
    arg_min(order_date_key, source_row_id) AS order_date_key,
    max(ship_date_key) AS last_ship_date_key, count(DISTINCT ship_date_key) AS shipments,
    count(*) AS lines, count(DISTINCT product_key) AS products, sum(quantity)::BIGINT AS units,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM fact_order_lines
GROUP BY order_id
