WITH asked AS (
    FROM order_feed WHERE row_id IN (SELECT source_row_id FROM fact_order_lines)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY batch_date)
)
SELECT batch_date, 'customer' AS lookup, fact.*
FROM asked JOIN dim_customer USING (customer_id)
JOIN fact_order_lines AS fact ON fact.customer_key = dim_customer.customer_key
UNION ALL
SELECT batch_date, 'product', fact.*
FROM asked JOIN dim_product USING (product_id, product_name)
JOIN fact_order_lines AS fact ON fact.product_key = dim_product.product_key
UNION ALL
SELECT batch_date, 'place', fact.*
FROM asked JOIN dim_geography USING (postal_code, city)
JOIN fact_order_lines AS fact ON fact.geography_key = dim_geography.geography_key
UNION ALL
SELECT batch_date, 'order', fact.*
FROM asked JOIN fact_order_lines AS fact ON fact.order_id = asked.order_id
