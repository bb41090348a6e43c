SELECT region, sum(sales)::DECIMAL(22, 4) AS total_sales,
    sum(profit)::DECIMAL(22, 4) AS total_profit, {{margin_percent}} AS profit_margin_pct
FROM fact_order_lines JOIN dim_geography USING (geography_key)
GROUP BY ALL
