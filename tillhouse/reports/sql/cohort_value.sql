WITH cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort, count(DISTINCT customer_id) AS cohort_size,
           count(DISTINCT customer_id) FILTER (transaction_id IS NOT NULL) AS buyers,
           coalesce(sum(total_amount), 0) AS revenue
    FROM customer_master LEFT JOIN sales_transactions USING (customer_id) GROUP BY 1
)
SELECT *, round(((revenue * 100000)::HUGEINT
                 // nullif(cohort_size * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS revenue_per_member
FROM cohorts
