WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([
            array_to_string(words[n : n + 1], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 1, 1))
        ]) AS shingle
    FROM (
        SELECT doc_id, regexp_extract_all({{lower_case_text}}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT ours, theirs
    FROM (
        SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = ours JOIN sizes AS b ON b.doc_id = theirs
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, theirs FROM reachable JOIN links ON ours = other
)
SELECT
    doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
