WITH RECURSIVE items AS (SELECT DISTINCT order_id, product_key FROM fact_order_lines),
total AS (SELECT count(DISTINCT order_id) AS orders FROM items),
holders AS (
    SELECT order_id, [product_key] AS products FROM items
    UNION ALL
    SELECT order_id, list_append(products, product_key)
    FROM holders JOIN items USING (order_id)
    WHERE product_key > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_key)
        >= greatest(5, (SELECT orders * 0.0005 FROM total))
)
SELECT array_to_string(products, ',') AS product_keys, len(products)::INT AS set_size,
    count(*) AS orders, count(*) / (SELECT orders FROM total) AS support
FROM holders
WHERE len(products) > 1
GROUP BY products
