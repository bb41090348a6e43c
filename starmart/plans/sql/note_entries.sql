-- Every entry of the product documents, trimmed, resolved against a relation named products.
SELECT * EXCLUDE (cleaned),
    cleaned[1] AS recommendation_type, cleaned[2] AS recommendation_text, cleaned[3] AS source_url,
    NOT list_contains(cleaned, '') AS filled,
    coalesce(product_key IN (SELECT product_key FROM products), false) AS known,
    row_number() OVER (ORDER BY run_date, note_no, entry_no) AS turn
FROM (
    SELECT note_no, run_date, product_key, entry_no, [
        regexp_replace(
            coalesce(field, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        )
        FOR field IN [entry.recommendation_type, entry.recommendation_text, entry.source_url]
    ] AS cleaned
    FROM (
        SELECT note_no, run_date, coalesce(product_key, named_key) AS product_key,
            unnest(recommendations) AS entry,
            generate_subscripts(recommendations, 1)::INT AS entry_no
        FROM product_notes
        LEFT JOIN (SELECT product_name, max(product_key) AS named_key FROM products GROUP BY ALL)
            USING (product_name)
    )
)
