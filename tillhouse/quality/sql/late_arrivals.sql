SELECT store_id, count(*) AS orders,
       count(*) FILTER (created_at::DATE > sale_date) AS late_orders,
       count(*) FILTER (created_at::DATE < sale_date) AS future_dated_orders,
       max(created_at::DATE - sale_date)::INTEGER AS longest_delay_days,
       coalesce(sum(total_amount) FILTER (date_trunc('month', created_at) > sale_date), 0) AS revenue_after_close
FROM sales_transactions WHERE sale_date IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
