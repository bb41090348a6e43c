WITH valid AS ({{valid_lines}}),
verdicts AS (
    SELECT batch_date, count(*) AS lines,
        count(*) FILTER (line_no NOT IN (SELECT line_no FROM valid)) AS invalid_lines,
        count(DISTINCT row_id) FILTER (copies > 1) AS repeated_row_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, row_id) AS copies FROM order_feed)
    GROUP BY batch_date
),
versions AS (
    SELECT source_row_id, sales, NULL::DATE AS since FROM fact_order_lines
    UNION ALL
    SELECT row_id, sales, batch_date
    FROM valid JOIN verdicts USING (batch_date)
    WHERE invalid_lines + repeated_row_ids = 0
),
states AS (
    SELECT batch_date, sales
    FROM verdicts JOIN versions ON since IS NULL OR since <= batch_date
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, source_row_id ORDER BY since DESC NULLS LAST
    ) = 1
)
SELECT batch_date, lines, invalid_lines, repeated_row_ids,
    invalid_lines + repeated_row_ids = 0 AS accepted,
    count(sales) AS fact_rows, coalesce(sum(sales), 0)::DECIMAL(22, 4) AS fact_sales
FROM verdicts LEFT JOIN states USING (batch_date)
GROUP BY ALL
