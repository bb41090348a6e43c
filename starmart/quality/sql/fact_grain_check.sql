SELECT order_id, product_key, count(*) AS lines, min(source_row_id) AS first_source_row_id,
    sum(quantity)::BIGINT AS units, sum(sales)::DECIMAL(22, 4) AS total_sales,
    count(DISTINCT (sales, quantity, discount, profit)) = 1 AS same_measures
FROM fact_order_lines
GROUP BY ALL
HAVING count(*) > 1
