SELECT category, sub_category, count(*) AS lines,
    if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL) AS intercept,
    if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
    if(slope < 0, -intercept / slope, NULL) AS break_even_discount
FROM fact_order_lines JOIN dim_product USING (product_key)
WHERE sales > 0
GROUP BY category, sub_category
