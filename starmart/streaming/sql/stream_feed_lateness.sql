SELECT batch_date, date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
    count(*) FILTER (row_id IN (SELECT source_row_id FROM fact_order_lines)) AS stored_lines,
    max(batch_date - order_date)::INT AS max_delay_days
FROM ({{valid_lines}})
GROUP BY batch_date, order_month
