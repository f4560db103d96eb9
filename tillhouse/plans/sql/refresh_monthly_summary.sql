SELECT date_trunc('month', sale_date)::DATE AS sale_month, store_id, count(*) AS orders,
       count(DISTINCT customer_id) AS buyers, sum(total_amount) AS revenue,
       sum(total_amount) FILTER (created_at < '2024-12-01') AS previous_revenue,
       count(*) - count(*) FILTER (created_at < '2024-12-01') AS new_orders
FROM sales_transactions GROUP BY 1, 2
