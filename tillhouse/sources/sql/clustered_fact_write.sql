SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS row_count,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id, sum(total_amount) AS revenue
FROM sales_transactions GROUP BY ALL
