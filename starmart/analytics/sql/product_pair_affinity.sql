WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_id, product_key FROM fact_order_lines)
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
