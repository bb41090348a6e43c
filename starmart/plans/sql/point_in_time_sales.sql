WITH sent AS ({{valid_lines}}),
lines AS (
    SELECT source_row_id, customer_id, order_date_key, sales
    FROM (FROM fact_order_lines ANTI JOIN sent ON row_id = source_row_id)
    LEFT JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT row_id, customer_id, order_date_key, sales FROM sent
    QUALIFY turn = max(turn) OVER (PARTITION BY row_id)
),
states AS (
    SELECT customer_id, NULL::DATE AS since, -9223372036854775807 AS since_key, segment
    FROM dim_customer
    UNION ALL
    SELECT customer_id, batch_date, strftime(batch_date, '%Y%m%d')::BIGINT, arg_min(segment, line_no)
    FROM sent GROUP BY customer_id, batch_date
)
SELECT
    source_row_id, lines.customer_id, order_date_key, sales, past.segment AS segment_then,
    past.since AS state_from, segment_now
FROM lines
LEFT JOIN states AS past ON past.customer_id = lines.customer_id AND since_key <= order_date_key
LEFT JOIN (
    SELECT customer_id, arg_max(segment, since_key) AS segment_now FROM states GROUP BY customer_id
) AS latest ON latest.customer_id = lines.customer_id
QUALIFY row_number() OVER (PARTITION BY source_row_id ORDER BY since_key DESC) = 1
