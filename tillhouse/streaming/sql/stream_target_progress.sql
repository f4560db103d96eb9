WITH running AS (
    SELECT region, sale_date, total_amount,
           sum(total_amount) OVER (PARTITION BY region, last_day(sale_date) ORDER BY sale_date) AS by_end_of_day
    FROM sales_transactions JOIN store_master USING (store_id) WHERE total_amount IS NOT NULL
)
SELECT t.region, target_month, monthly_target, coalesce(sum(total_amount), 0) AS actual_sales,
       greatest(monthly_target - actual_sales, 0) AS remaining,
       min(sale_date) FILTER (by_end_of_day >= monthly_target) AS reached_on
FROM region_targets t LEFT JOIN running r ON r.region = t.region AND last_day(sale_date) = last_day(target_month)
GROUP BY 1, 2, 3
