WITH sent AS (
    SELECT *, min(turn) OVER (PARTITION BY customer_id) AS first_turn
    FROM ({{valid_lines}})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, line_no) = 1
)
SELECT
    coalesce(
        customer_key,
        (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
        + row_number() OVER (PARTITION BY customer_key ORDER BY first_turn)
    ) AS customer_key,
    customer_id,
    coalesce(sent.customer_name, kept.customer_name) AS customer_name,
    coalesce(sent.segment, kept.segment) AS segment
FROM dim_customer AS kept FULL JOIN sent USING (customer_id)
