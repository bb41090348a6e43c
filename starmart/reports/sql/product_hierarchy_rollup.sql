WITH nodes AS (
    SELECT (3 - bit_count(grouping(category, sub_category, product_key)))::INT AS depth,
        category, sub_category, product_key, count(DISTINCT order_id) AS orders,
        sum(quantity)::BIGINT AS units, sum(sales)::DECIMAL(22, 4) AS total_sales,
        sum(profit)::DECIMAL(22, 4) AS total_profit
    FROM fact_order_lines JOIN dim_product USING (product_key)
    GROUP BY ROLLUP (category, sub_category, product_key)
    HAVING count(*) > 0
)
SELECT *, if(depth = 0, NULL, total_sales / nullif(sum(total_sales) OVER siblings, 0))
    AS share_of_parent
FROM nodes
WINDOW siblings AS (
    PARTITION BY depth, if(depth > 1, category, NULL), if(depth > 2, sub_category, NULL)
)
