SELECT sale_date, region, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue,
       count(*) FILTER (created_at::DATE > sale_date) AS late_orders,
       coalesce(sum(total_amount) FILTER (created_at::DATE > sale_date), 0) AS late_revenue
FROM sales_transactions JOIN store_master USING (store_id)
WHERE sale_date IS NOT NULL GROUP BY 1, 2
