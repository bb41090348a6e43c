WITH months AS (
    SELECT category, year, month_num, sum(sales)::DECIMAL(22, 4) AS total_sales,
        (sum(sales) * 10000)::HUGEINT AS whole
    FROM fact_order_lines
    JOIN dim_product USING (product_key)
    JOIN dim_date ON date_key = order_date_key
    GROUP BY ALL
)
SELECT m.category, m.year, m.month_num, m.total_sales,
    (sum(m.total_sales) OVER (PARTITION BY m.category, m.year ORDER BY m.month_num))::DECIMAL(22, 4)
        AS ytd_sales,
    p.total_sales AS prior_year_sales,
    round(((m.whole - p.whole) * 100000 // nullif(p.whole, 0))::DECIMAL(30, 0) * 0.001, 2)
        ::DECIMAL(20, 2) AS growth_pct
FROM months AS m
LEFT JOIN months AS p
    ON p.category = m.category AND p.month_num = m.month_num AND p.year = m.year - 1
