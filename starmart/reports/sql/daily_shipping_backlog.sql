SELECT date_key, ship_mode,
    count(*) FILTER (order_date_key = date_key) AS placed_lines,
    count(*) FILTER (ship_date_key = date_key) AS shipped_lines,
    count(*) FILTER (ship_date_key > date_key) AS open_lines,
    coalesce(sum(sales) FILTER (ship_date_key > date_key), 0)::DECIMAL(22, 4) AS open_sales
FROM (SELECT *, unnest((SELECT list(date_key) FROM dim_date)) AS date_key FROM dim_ship_mode) AS days
LEFT JOIN fact_order_lines AS f
    ON f.ship_mode_key = days.ship_mode_key
    AND date_key BETWEEN least(order_date_key, ship_date_key)
        AND greatest(order_date_key, ship_date_key)
GROUP BY date_key, ship_mode
