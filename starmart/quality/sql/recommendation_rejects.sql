WITH products AS (FROM dim_product)
SELECT note_no, entry_no, run_date,
    CASE WHEN product_key IS NULL THEN 'unresolved_product'
         WHEN NOT known THEN 'unknown_key'
         WHEN recommendation_type = '' THEN 'blank_type'
         WHEN recommendation_text = '' THEN 'blank_text'
         ELSE 'blank_url' END AS reason
FROM ({{note_entries}})
WHERE NOT (known AND filled)
