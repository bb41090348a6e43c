WITH lines AS (
    SELECT region, full_date, order_id, customer_key, sales
    FROM fact_order_lines
    JOIN dim_geography USING (geography_key)
    JOIN dim_date ON date_key = order_date_key
)
SELECT days.region, order_date,
    (sum(sales) FILTER (full_date = order_date))::DECIMAL(22, 4) AS day_sales,
    sum(sales)::DECIMAL(22, 4) AS sales_28d, count(DISTINCT order_id) AS orders_28d,
    count(DISTINCT customer_key) AS customers_28d
FROM (SELECT DISTINCT region, full_date AS order_date FROM lines) AS days
JOIN lines ON lines.region = days.region AND full_date BETWEEN order_date - 27 AND order_date
GROUP BY ALL
