SELECT category, sub_category, discount, count(*) AS lines,
    count(*) FILTER (profit < 0) AS loss_lines, sum(quantity)::BIGINT AS units,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit,
    {{margin_percent}} AS profit_margin_pct
FROM fact_order_lines JOIN dim_product USING (product_key)
GROUP BY ALL
