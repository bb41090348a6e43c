SELECT batch_date, column_name, count(*) AS lines, count(*) - count(cell) AS null_cells,
    count(*) FILTER (cell = '') AS empty_cells, null_cells + empty_cells = 0 AS passed
FROM (SELECT * EXCLUDE (line_no) REPLACE (row_id::VARCHAR AS row_id) FROM order_feed)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
GROUP BY batch_date, column_name
