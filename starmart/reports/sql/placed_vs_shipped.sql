SELECT verb || ' in 2016' AS basis, count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units, sum(sales)::DECIMAL(22, 4) AS total_sales,
    sum(profit)::DECIMAL(22, 4) AS total_profit
FROM (VALUES ('Placed'), ('Shipped')) AS bases (verb)
LEFT JOIN fact_order_lines ON if(verb = 'Placed', order_date_key, ship_date_key) // 10000 = 2016
GROUP BY verb
