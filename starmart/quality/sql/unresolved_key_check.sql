WITH lookups AS (
    SELECT batch_date, unnest([1, 2, 3, 4]) AS turn,
        unnest(['customer_key', 'product_key', 'geography_key', 'ship_mode_key']) AS key_name,
        unnest(hits) AS hit
    FROM (
        SELECT batch_date, [
            EXISTS (FROM dim_customer WHERE customer_id = l.customer_id),
            EXISTS (FROM dim_product WHERE product_id = l.product_id AND product_name = l.product_name),
            EXISTS (FROM dim_geography WHERE postal_code = l.postal_code AND city = l.city),
            EXISTS (FROM dim_ship_mode WHERE ship_mode = l.ship_mode)
        ] AS hits
        FROM order_feed AS l
    )
)
SELECT batch_date, key_name, count(*) AS lines, count(*) FILTER (NOT hit) AS unresolved_lines,
    turn IS NOT DISTINCT FROM min(min(turn) FILTER (NOT hit)) OVER (PARTITION BY batch_date)
        AS first_failure
FROM lookups
GROUP BY batch_date, key_name, turn
