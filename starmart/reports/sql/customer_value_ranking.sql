WITH customers AS (
    SELECT customer_key, customer_id, segment, count(DISTINCT order_id) AS orders,
        coalesce(sum(sales), 0)::DECIMAL(22, 4) AS total_sales,
        coalesce(sum(profit), 0)::DECIMAL(22, 4) AS total_profit,
        max(order_date_key) AS last_order_date_key
    FROM dim_customer LEFT JOIN fact_order_lines USING (customer_key)
    GROUP BY ALL
)
SELECT *, row_number() OVER by_sales AS sales_rank,
    (sum(total_sales) OVER by_sales)::DECIMAL(22, 4) AS cumulative_sales
FROM customers
WINDOW by_sales AS (ORDER BY total_sales DESC, customer_key)
