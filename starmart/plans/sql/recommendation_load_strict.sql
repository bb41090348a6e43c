WITH products AS (FROM dim_product),
entries AS (SELECT * FROM ({{note_entries}}) WHERE filled AND product_key IS NOT NULL),
verdicts AS (
    SELECT run_date, count(turn) AS submitted, count(*) FILTER (NOT known) AS orphan_entries,
        orphan_entries = 0 AS accepted
    FROM (SELECT DISTINCT run_date FROM product_notes) LEFT JOIN entries USING (run_date)
    GROUP BY run_date
),
added AS (
    SELECT min(run_date) AS since
    FROM entries
    JOIN verdicts USING (run_date)
    ANTI JOIN dim_product_recommendations USING (product_key, recommendation_type, source_url)
    WHERE accepted
    GROUP BY product_key, recommendation_type, source_url
)
SELECT *,
    (SELECT count(*) FROM dim_product_recommendations)
    + (SELECT count(*) FROM added WHERE since <= run_date) AS table_rows
FROM verdicts
