SELECT order_date, region, count(*) AS lines, sum(quantity)::BIGINT AS units,
    sum(sales)::DECIMAL(22, 4) AS total_sales, sum(profit)::DECIMAL(22, 4) AS total_profit
FROM (SELECT DISTINCT ON (row_id) * FROM ({{valid_lines}}) ORDER BY turn DESC)
GROUP BY ALL
