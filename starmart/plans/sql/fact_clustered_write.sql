WITH covered AS (
    SELECT f.sales, unnest([
        'none',
        if(f.order_date_key = probe.order_date_key, 'order_date_key', NULL),
        if(f.ship_date_key = probe.ship_date_key, 'ship_date_key', NULL),
        if(f.customer_key = probe.customer_key, 'customer_key', NULL),
        if(f.product_key = probe.product_key, 'product_key', NULL),
        if(f.geography_key = probe.geography_key, 'geography_key', NULL),
        if(f.order_id = probe.order_id, 'order_id', NULL)
    ]) AS filter_column
    FROM fact_order_lines AS f
    JOIN fact_order_lines AS probe
        ON probe.order_line_key = (SELECT max(order_line_key) FROM fact_order_lines)
)
SELECT filter_column, count(sales) AS lines, coalesce(sum(sales), 0)::DECIMAL(22, 4) AS total_sales
FROM (
    SELECT unnest([
        'none', 'order_date_key', 'ship_date_key', 'customer_key', 'product_key', 'geography_key',
        'order_id'
    ]) AS filter_column
)
LEFT JOIN covered USING (filter_column)
GROUP BY filter_column
