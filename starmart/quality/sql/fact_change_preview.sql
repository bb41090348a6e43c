WITH compared AS (
    SELECT row_id, order_line_key IS NULL AS is_new, l.sales - coalesce(f.sales, 0) AS sales_delta,
        concat_ws(',',
            if(l.order_id = f.order_id, NULL, 'order_id'),
            if(l.order_date_key = f.order_date_key, NULL, 'order_date'),
            if(l.ship_date_key = f.ship_date_key, NULL, 'ship_date'),
            if(l.customer_id = c.customer_id, NULL, 'customer'),
            if(l.product_id = p.product_id AND l.product_name = p.product_name, NULL, 'product'),
            if(l.postal_code = g.postal_code AND l.city = g.city, NULL, 'geography'),
            if(l.ship_mode = m.ship_mode, NULL, 'ship_mode'),
            if(l.sales = f.sales, NULL, 'sales'),
            if(l.quantity = f.quantity, NULL, 'quantity'),
            if(l.discount = f.discount, NULL, 'discount'),
            if(l.profit = f.profit, NULL, 'profit')
        ) AS differences
    FROM (SELECT DISTINCT ON (row_id) * FROM ({{valid_lines}}) ORDER BY turn DESC) AS l
    LEFT JOIN fact_order_lines AS f ON source_row_id = row_id
    LEFT JOIN dim_customer AS c USING (customer_key)
    LEFT JOIN dim_product AS p USING (product_key)
    LEFT JOIN dim_geography AS g USING (geography_key)
    LEFT JOIN dim_ship_mode AS m USING (ship_mode_key)
)
SELECT row_id, if(is_new, 'insert', if(differences = '', 'unchanged', 'update')) AS change_type,
    if(is_new, '', differences) AS changed_columns, sales_delta::DECIMAL(13, 4) AS sales_delta
FROM compared
