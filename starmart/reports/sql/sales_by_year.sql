SELECT year, sum(sales)::DECIMAL(22, 4) AS total_sales, count(DISTINCT order_id) AS orders
FROM fact_order_lines JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
