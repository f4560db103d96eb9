WITH accounts AS (
-- include: tillhouse.etl customer_identity_groups
)
SELECT date_trunc('month', first_signup)::DATE AS cohort, count(DISTINCT person_id) AS cohort_size,
       count(DISTINCT person_id) FILTER (transaction_id IS NOT NULL) AS buyers,
       coalesce(sum(total_amount), 0) AS revenue,
       round(((revenue * 1000)::HUGEINT // cohort_size)::DECIMAL(30) * 0.001, 2) AS revenue_per_member
FROM accounts LEFT JOIN sales_transactions USING (customer_id) GROUP BY 1
