SELECT column_name, key_value, count(*) AS approx_lines
FROM order_feed UNPIVOT (key_value FOR column_name IN (customer_id, product_id, postal_code))
WHERE key_value <> ''
GROUP BY column_name, key_value
HAVING count(*) >= (SELECT 0.0075::DOUBLE * count(*) FROM order_feed)
