WITH valid AS ({{valid_lines}})
SELECT f.batch_date, count(*) AS lines_read, count(*) - count(v.line_no) AS lines_rejected,
    len(list_distinct(list(v.order_date) || list(v.ship_date))) AS date_rows,
    count(DISTINCT v.customer_id) AS customer_rows,
    count(DISTINCT [v.product_id, v.product_name]) FILTER (turn > 0) AS product_rows,
    count(DISTINCT [v.postal_code, v.city]) FILTER (turn > 0) AS geography_rows,
    count(DISTINCT v.ship_mode) AS ship_mode_rows,
    count(DISTINCT v.row_id) AS fact_rows
FROM order_feed AS f LEFT JOIN valid AS v ON v.line_no = f.line_no
GROUP BY f.batch_date
