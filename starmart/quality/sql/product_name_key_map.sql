SELECT product_name, max(product_key) AS product_key, count(*) AS candidates
FROM dim_product
GROUP BY product_name
