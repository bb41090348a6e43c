SELECT batch_date, row_id, count(*) AS copies,
    count(DISTINCT [*COLUMNS(* EXCLUDE (line_no, batch_date, row_id))]) AS versions,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM order_feed
WHERE row_id IS NOT NULL
GROUP BY batch_date, row_id
HAVING count(*) > 1
