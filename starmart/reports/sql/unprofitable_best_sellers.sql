SELECT product_name, category, sub_category, rank() OVER (ORDER BY sum(sales) DESC) AS sales_rank,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit,
    {{discount_percent}} AS avg_discount_pct
FROM fact_order_lines JOIN dim_product USING (product_key)
GROUP BY product_name, category, sub_category
QUALIFY total_profit <= 0
