SELECT ship_mode, region, count(*) AS lines, count(*) FILTER (days_to_ship < 0) AS negative_lines,
    avg(days_to_ship) AS avg_days,
    list_sort(list(days_to_ship))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days_to_ship))[(count(*) * 95 + 99) // 100] AS p95_days,
    max(days_to_ship) AS max_days
FROM fact_order_lines
JOIN dim_ship_mode USING (ship_mode_key)
JOIN dim_geography USING (geography_key)
GROUP BY ship_mode, region
