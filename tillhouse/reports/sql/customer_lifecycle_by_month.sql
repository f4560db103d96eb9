WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS sale_month
    FROM sales_transactions WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
states AS (
    SELECT sale_month, is_active, was_active, sale_month = min(sale_month) OVER (PARTITION BY customer_id) AS is_new
    FROM (SELECT *, true AS is_active FROM active)
    FULL JOIN (SELECT customer_id, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, true AS was_active FROM active)
        USING (customer_id, sale_month)
)
SELECT sale_month, count(is_active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (was_active AND is_active IS NULL) AS lapsed_customers
FROM (SELECT unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS sale_month)
LEFT JOIN states USING (sale_month)
GROUP BY ALL
