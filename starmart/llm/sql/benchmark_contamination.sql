WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all({{lower_case_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 13) AS width,
            unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
        FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
    )
),
occurrences AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM (
        SELECT doc_id, width, unnest(starts) AS start,
            unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN starts]) AS passage
        FROM (
            SELECT *, generate_series(1, len(words) - width + 1) AS starts
            FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
        )
    )
    JOIN windows USING (width, passage)
)
SELECT
    doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts
LEFT JOIN (
    SELECT doc_id, count(DISTINCT word) AS hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM occurrences GROUP BY doc_id
) USING (doc_id)
WHERE doc_id IS NOT NULL
