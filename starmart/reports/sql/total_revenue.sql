SELECT sum(sales)::DECIMAL(22, 4) AS total_revenue FROM fact_order_lines
