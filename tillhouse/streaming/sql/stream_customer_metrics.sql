SELECT customer_id, count(*) AS frequency, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       (DATE '2025-01-01' - last_sale)::INTEGER AS recency_days, sum(total_amount) AS monetary
FROM sales_transactions WHERE customer_id IS NOT NULL GROUP BY 1
