WITH products AS (FROM dim_product)
SELECT run_date, documents, count(turn) AS entries,
    count(turn) FILTER (product_key IS NULL) AS skipped_unresolved,
    count(product_key) FILTER (NOT known) AS skipped_unknown_key,
    count(*) FILTER (known AND NOT filled) AS skipped_blank,
    count(*) FILTER (known AND filled) AS submitted,
    count(DISTINCT (product_key, recommendation_type, source_url)) FILTER (known AND filled)
        AS distinct_rows
FROM (SELECT run_date, count(*) AS documents FROM product_notes GROUP BY run_date)
LEFT JOIN ({{note_entries}}) USING (run_date)
GROUP BY run_date, documents
