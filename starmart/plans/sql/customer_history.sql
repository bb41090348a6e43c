WITH states AS (
    SELECT customer_id, customer_name, segment, NULL::DATE AS valid_from FROM dim_customer
    UNION ALL
    SELECT customer_id, customer_name, segment, batch_date
    FROM ({{valid_lines}})
    QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id, batch_date)
),
versions AS (
    SELECT * FROM states
    QUALIFY [customer_name, segment] IS DISTINCT FROM lag([customer_name, segment])
        OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INT AS version_no, customer_name, segment,
    valid_from, lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
