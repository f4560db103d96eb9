WITH january AS (
    SELECT region, monthly_target, coalesce(sum(total_amount), 0) AS actual_sales
    FROM (VALUES ('North', 50000), ('South', 45000), ('East', 60000), ('West', 55000)) plan (region, monthly_target)
    LEFT JOIN store_master USING (region)
    LEFT JOIN (FROM sales_transactions WHERE strftime(sale_date, '%Y-%m') = '2023-01') USING (store_id)
    GROUP BY ALL
)
SELECT region, monthly_target::BIGINT AS monthly_target, actual_sales, actual_sales - monthly_target AS variance,
       round(((actual_sales * 10000000)::HUGEINT
              // nullif(monthly_target * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS achievement_pct
FROM january ORDER BY ALL
