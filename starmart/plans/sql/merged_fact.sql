-- The fact after merging a relation named keyed_lines: valid lines with their dimension keys.
SELECT * FROM fact_order_lines ANTI JOIN keyed_lines ON row_id = source_row_id
UNION ALL
SELECT
    coalesce(
        order_line_key,
        (SELECT coalesce(max(order_line_key), 0) FROM fact_order_lines)
        + row_number() OVER (PARTITION BY order_line_key ORDER BY first_turn)
    ),
    row_id, order_id, order_date_key, ship_date_key, customer_key, product_key, geography_key,
    ship_mode_key, sales, quantity, discount, profit, days_to_ship
FROM (
    SELECT *, min(turn) OVER (PARTITION BY row_id) AS first_turn
    FROM keyed_lines
    QUALIFY turn = max(turn) OVER (PARTITION BY row_id)
)
LEFT JOIN (SELECT source_row_id AS row_id, order_line_key FROM fact_order_lines) USING (row_id)
