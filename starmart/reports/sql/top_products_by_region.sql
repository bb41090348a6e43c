SELECT region, year,
    (row_number() OVER (
        PARTITION BY region, year ORDER BY sum(sales) DESC, product_name, category, sub_category
    ))::INT AS sales_rank,
    product_name, category, sub_category, sum(sales)::DECIMAL(22, 4) AS total_sales,
    sum(quantity)::BIGINT AS total_units, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM fact_order_lines
JOIN dim_product USING (product_key)
JOIN dim_geography USING (geography_key)
JOIN dim_date ON date_key = order_date_key
GROUP BY region, year, product_name, category, sub_category
QUALIFY sales_rank <= 5
