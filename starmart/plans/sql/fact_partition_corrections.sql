WITH moves AS (
    SELECT floor(f.order_date_key / 10000)::INT AS old_year,
        floor(coalesce(l.order_date_key, f.order_date_key) / 10000)::INT AS new_year,
        coalesce(l.sales, f.sales) AS sales
    FROM fact_order_lines AS f
    LEFT JOIN (SELECT DISTINCT ON (row_id) * FROM ({{valid_lines}}) ORDER BY turn DESC) AS l
        ON row_id = source_row_id
)
SELECT order_year,
    count(*) FILTER (old_year = order_year) AS lines_before,
    count(*) FILTER (new_year <> order_year) AS moved_out,
    count(*) FILTER (old_year <> order_year) AS moved_in,
    count(*) FILTER (new_year = order_year) AS lines_after,
    coalesce(sum(sales) FILTER (new_year = order_year), 0)::DECIMAL(22, 4) AS sales_after
FROM (SELECT *, unnest(list_distinct([old_year, new_year])) AS order_year FROM moves)
GROUP BY order_year
