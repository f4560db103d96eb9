SELECT date_trunc('month', sale_date)::DATE AS sale_month, region, sum(total_amount) AS monthly_revenue
FROM sales_transactions JOIN store_master USING (store_id)
GROUP BY ALL ORDER BY ALL
