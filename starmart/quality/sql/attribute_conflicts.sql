WITH valid AS ({{valid_lines}}),
claims (batch_date, line_no, dimension, key_first, key_second, attributes) AS (
    SELECT batch_date, line_no, 'customer', customer_id, NULL, [customer_name, segment] FROM valid
    UNION ALL
    SELECT batch_date, line_no, 'product', product_id, product_name, [category, sub_category]
    FROM valid
    UNION ALL
    SELECT batch_date, line_no, 'geography', postal_code, city, [state, region, country] FROM valid
)
SELECT batch_date, dimension, key_first, key_second, min(line_no) AS winning_line_no,
    count(*) AS lines, count(DISTINCT attributes) AS variants,
    count(*) FILTER (attributes <> winner) AS overruled_lines
FROM (
    SELECT *, first(attributes) OVER (
        PARTITION BY batch_date, dimension, key_first, key_second ORDER BY line_no
    ) AS winner
    FROM claims
)
GROUP BY ALL
HAVING variants > 1
