-- The rows of an ordinary load. Row IDs with a line that was ready at once got their keys first.
WITH ready AS (SELECT source_row_id, order_line_key AS early_key FROM ({{fact_upsert_guarded}}))
SELECT
    coalesce(
        early_key,
        (SELECT coalesce(max(early_key), 0) FROM ready)
        + row_number() OVER (PARTITION BY early_key ORDER BY order_line_key)
    ) AS order_line_key,
    * EXCLUDE (order_line_key, early_key)
FROM ({{order_batch_load}}) LEFT JOIN ready USING (source_row_id)
