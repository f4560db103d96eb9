WITH profile AS (
    SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
           isodow(sale_date)::INTEGER AS day_of_week, isodow(sale_date) > 5 AS is_weekend,
           count(DISTINCT sale_date)::INTEGER AS calendar_days, count(transaction_id) AS orders,
           coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS sale_date)
    LEFT JOIN sales_transactions USING (sale_date)
    GROUP BY ALL
)
SELECT *, round(((revenue * 100000)::HUGEINT
                 // nullif(calendar_days * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS revenue_per_day
FROM profile
