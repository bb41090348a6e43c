WITH years AS ({{sales_by_year}}),
placed AS (SELECT * FROM ({{placed_vs_shipped}}) WHERE basis = 'Placed in 2016'),
checks (check_name, one, other) AS (
    SELECT 'regions_sum_to_total', ({{total_revenue}}),
        (SELECT sum(total_sales) FROM ({{region_performance}}))
    UNION ALL
    SELECT 'years_sum_to_total', ({{total_revenue}}), (SELECT sum(total_sales) FROM years)
    UNION ALL
    SELECT 'placed_sales_match_year', (SELECT total_sales FROM years WHERE year = 2016), total_sales
    FROM placed
    UNION ALL
    SELECT 'placed_orders_match_year', (SELECT orders FROM years WHERE year = 2016), orders
    FROM placed
)
SELECT check_name, coalesce(one, 0)::DECIMAL(22, 4) AS expected,
    coalesce(other, 0)::DECIMAL(22, 4) AS actual, expected = actual AS passed
FROM checks
