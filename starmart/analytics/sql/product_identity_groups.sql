WITH RECURSIVE links AS (
    SELECT a.product_key, b.product_key AS other
    FROM dim_product AS a JOIN dim_product AS b USING (product_id)
    UNION
    SELECT a.product_key, b.product_key
    FROM dim_product AS a JOIN dim_product AS b USING (product_name)
),
reach AS (
    SELECT product_key, other FROM links
    UNION
    SELECT reach.product_key, links.other FROM reach JOIN links ON links.product_key = reach.other
),
sold AS (SELECT product_key AS other, sum(sales) AS sales FROM fact_order_lines GROUP BY ALL)
SELECT product_key, min(other) AS group_key, count(*) AS group_size,
    coalesce(sum(sales), 0)::DECIMAL(22, 4) AS group_sales
FROM reach LEFT JOIN sold USING (other)
GROUP BY product_key
