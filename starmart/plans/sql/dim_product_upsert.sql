WITH sent AS (
    SELECT *, min(turn) OVER (PARTITION BY product_id, product_name) AS first_turn
    FROM ({{valid_lines}})
    QUALIFY row_number() OVER (
        PARTITION BY product_id, product_name ORDER BY batch_date DESC, line_no
    ) = 1
)
SELECT
    coalesce(
        product_key,
        (SELECT coalesce(max(product_key), 0) FROM dim_product)
        + row_number() OVER (PARTITION BY product_key ORDER BY first_turn)
    ) AS product_key,
    product_id,
    product_name,
    coalesce(sent.category, kept.category) AS category,
    coalesce(sent.sub_category, kept.sub_category) AS sub_category
FROM dim_product AS kept FULL JOIN sent USING (product_id, product_name)
