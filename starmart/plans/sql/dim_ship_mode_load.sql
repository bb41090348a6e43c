SELECT * FROM dim_ship_mode
UNION ALL
SELECT
    (SELECT coalesce(max(ship_mode_key), 0) FROM dim_ship_mode)
    + row_number() OVER (ORDER BY min(turn)),
    ship_mode
FROM ({{valid_lines}}) ANTI JOIN dim_ship_mode USING (ship_mode)
GROUP BY ship_mode
