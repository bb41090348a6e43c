WITH lines AS (
    SELECT customer_key, sales, full_date,
        date_trunc('month', min(full_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_order_lines JOIN dim_date ON date_key = order_date_key
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_customers FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
    cohort_customers, count(DISTINCT customer_key) AS active_customers,
    sum(sales)::DECIMAL(22, 4) AS total_sales, active_customers / cohort_customers AS retention
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers
