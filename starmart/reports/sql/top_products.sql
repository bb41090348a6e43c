SELECT product_name, category, sub_category, sum(sales)::DECIMAL(22, 4) AS total_sales,
    sum(quantity)::BIGINT AS total_units, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM fact_order_lines JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_sales DESC, product_name, category, sub_category
LIMIT 5
