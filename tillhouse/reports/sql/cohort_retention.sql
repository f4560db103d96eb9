WITH cohorts AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort, count(DISTINCT customer_id) AS cohort_size,
           nullif(count(DISTINCT customer_id) FILTER (period = 0), 0) AS m0_customers,
           nullif(count(DISTINCT customer_id) FILTER (period = 1), 0) AS m1_customers,
           nullif(count(DISTINCT customer_id) FILTER (period = 2), 0) AS m2_customers
    FROM (
        SELECT *, date_diff('month', signup_date, sale_date) AS period
        FROM customer_master LEFT JOIN sales_transactions USING (customer_id)
    )
    WHERE signup_date IS NOT NULL
    GROUP BY 1 HAVING count(transaction_id) > 0
)
SELECT *, round(((m1_customers * 10000000)::HUGEINT
                 // nullif(m0_customers * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS m1_retention_pct
FROM cohorts ORDER BY ALL
