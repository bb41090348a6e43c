SELECT question_no, label, value::DECIMAL(22, 4) AS value, verdict
FROM (
    SELECT 1 AS question_no, country AS label, sum(sales) AS value, 'PASS' AS verdict
    FROM fact_order_lines JOIN dim_geography USING (geography_key) GROUP BY country
    UNION ALL
    SELECT 2, NULL, sum(sales), 'PASS'
    FROM fact_order_lines WHERE order_date_key BETWEEN 20160301 AND 20160331
    UNION ALL
    SELECT
        3, ship_mode,
        round((sum(days_to_ship) * 100000 // count(*))::DECIMAL(25, 0) * 0.00001, 4), 'PASS'
    FROM fact_order_lines JOIN dim_ship_mode USING (ship_mode_key) GROUP BY ship_mode
    UNION ALL
    SELECT 4, NULL, sum(sales), 'PASS'
    FROM fact_order_lines WHERE order_date_key BETWEEN 20150101 AND 20171231
    UNION ALL
    SELECT 5, category, count(*), 'PASS'
    FROM fact_order_lines JOIN dim_product USING (product_key) WHERE profit < 0 GROUP BY category
    UNION ALL
    SELECT 6, NULL, count(DISTINCT order_id), if(count(DISTINCT order_id) = count(*), 'PASS', 'FAIL')
    FROM fact_order_lines
    UNION ALL
    SELECT 7, NULL, NULL, 'FAIL'
)
