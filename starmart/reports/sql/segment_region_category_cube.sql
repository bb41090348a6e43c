SELECT segment, region, category, count(*) AS lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_key) AS customers, sum(sales)::DECIMAL(22, 4) AS total_sales,
    sum(profit)::DECIMAL(22, 4) AS total_profit, {{discount_percent}} AS avg_discount_pct,
    {{margin_percent}} AS profit_margin_pct
FROM fact_order_lines
JOIN dim_customer USING (customer_key)
JOIN dim_geography USING (geography_key)
JOIN dim_product USING (product_key)
GROUP BY CUBE (segment, region, category)
HAVING count(*) > 0
