SELECT category, sub_category, sum(profit)::DECIMAL(22, 4) AS total_profit,
    sum(sales)::DECIMAL(22, 4) AS total_sales, count(DISTINCT order_id) AS orders
FROM fact_order_lines JOIN dim_product USING (product_key)
GROUP BY ALL
HAVING total_profit < 0
