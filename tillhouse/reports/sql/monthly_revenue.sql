SELECT date_trunc('month', sale_date)::DATE AS sale_month, sum(total_amount) AS monthly_revenue
FROM sales_transactions GROUP BY ALL ORDER BY ALL
