SELECT 'fact_order_lines' AS table_name, (SELECT count(*) FROM fact_order_lines) AS rows_before,
    count(*) AS rows_after, max(order_line_key) AS max_key,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM ({{order_batch_load}})
UNION ALL
SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(*), max(date_key), NULL, NULL
FROM ({{dim_date_load}})
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*), max(customer_key), NULL, NULL
FROM ({{dim_customer_upsert}})
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(*), max(product_key), NULL, NULL
FROM ({{dim_product_upsert}})
UNION ALL
SELECT 'dim_geography', (SELECT count(*) FROM dim_geography), count(*), max(geography_key),
    NULL, NULL
FROM ({{dim_geography_upsert}})
UNION ALL
SELECT 'dim_ship_mode', (SELECT count(*) FROM dim_ship_mode), count(*), max(ship_mode_key),
    NULL, NULL
FROM ({{dim_ship_mode_load}})
