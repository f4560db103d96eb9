WITH cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort, count(*) AS cohort_size
    FROM customer_master WHERE year(signup_date) <= 2024 GROUP BY 1
),
activity AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort, date_diff('month', signup_date, sale_date) AS period,
           customer_id, total_amount
    FROM customer_master JOIN sales_transactions USING (customer_id)
),
cells AS (
    SELECT cohort, period::INTEGER AS period, cohort_size, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT *, unnest(range(date_diff('month', cohort, DATE '2025-01-01'))) AS period FROM cohorts)
    LEFT JOIN activity USING (cohort, period)
    GROUP BY ALL
)
SELECT cohort, period, cohort_size, active_customers,
       round(((active_customers * 10000000)::HUGEINT
              // nullif(cohort_size * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS retention_pct,
       revenue,
       round(((sum(revenue) OVER (PARTITION BY cohort ORDER BY period) * 100000)::HUGEINT
              // nullif(cohort_size * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS value_per_member
FROM cells
