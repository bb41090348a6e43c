SELECT (5 - bit_count(grouping(country, region, state, city, postal_code)))::INT AS depth,
    country, region, state, city, postal_code, count(*) AS lines, count(DISTINCT order_id) AS orders,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM fact_order_lines JOIN dim_geography USING (geography_key)
GROUP BY ROLLUP (country, region, state, city, postal_code)
HAVING count(*) > 0
