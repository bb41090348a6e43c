SELECT
    translate(
        regexp_extract(regexp_replace(source_url, '^[A-Za-z]+://', ''), '^[^/?#:]*'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host,
    count(*) AS recommendations, count(DISTINCT product_key) AS products,
    count(DISTINCT source_url) AS urls, min(recommendation_date) AS oldest_date,
    max(recommendation_date) AS newest_date
FROM dim_product_recommendations
GROUP BY ALL
