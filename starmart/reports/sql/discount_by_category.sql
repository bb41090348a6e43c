SELECT category, {{discount_percent}} AS avg_discount_pct
FROM fact_order_lines JOIN dim_product USING (product_key)
GROUP BY ALL
