WITH products AS (FROM dim_product),
sent AS (
    SELECT *, min(turn) OVER same_row AS first_turn
    FROM ({{note_entries}})
    WHERE known AND filled
    WINDOW same_row AS (PARTITION BY product_key, recommendation_type, source_url)
    QUALIFY turn = max(turn) OVER same_row
)
SELECT
    coalesce(
        recommendation_key,
        (SELECT coalesce(max(recommendation_key), 0) FROM dim_product_recommendations)
        + row_number() OVER (PARTITION BY recommendation_key ORDER BY first_turn)
    ) AS recommendation_key,
    product_key,
    coalesce(run_date, recommendation_date) AS recommendation_date,
    coalesce(sent.recommendation_text, kept.recommendation_text) AS recommendation_text,
    recommendation_type,
    source_url
FROM dim_product_recommendations AS kept
FULL JOIN sent USING (product_key, recommendation_type, source_url)
