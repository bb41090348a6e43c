SELECT count(*) AS total_orders FROM (SELECT DISTINCT order_id FROM fact_order_lines)
