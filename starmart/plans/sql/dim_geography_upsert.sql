WITH sent AS (
    SELECT *, min(turn) OVER (PARTITION BY postal_code, city) AS first_turn
    FROM ({{valid_lines}})
    QUALIFY row_number() OVER (PARTITION BY postal_code, city ORDER BY batch_date DESC, line_no) = 1
)
SELECT
    coalesce(
        geography_key,
        (SELECT coalesce(max(geography_key), 0) FROM dim_geography)
        + row_number() OVER (PARTITION BY geography_key ORDER BY first_turn)
    ) AS geography_key,
    postal_code,
    city,
    coalesce(sent.state, kept.state) AS state,
    coalesce(sent.region, kept.region) AS region,
    coalesce(sent.country, kept.country) AS country
FROM dim_geography AS kept FULL JOIN sent USING (postal_code, city)
