WITH lines AS ({{valid_lines}}),
days AS (
    SELECT order_date_key AS date_key, order_date AS d FROM lines
    UNION
    SELECT ship_date_key, ship_date FROM lines
)
SELECT * FROM dim_date
UNION ALL
SELECT date_key, d, isodow(d)::SMALLINT, dayname(d), day(d)::SMALLINT, dayofyear(d)::SMALLINT,
    week(d)::SMALLINT, month(d)::SMALLINT, monthname(d), quarter(d)::SMALLINT, year(d)::SMALLINT,
    isodow(d) > 5
FROM days ANTI JOIN dim_date USING (date_key)
