SELECT customer_id, first_name, last_name, count(*) AS total_orders, sum(total_amount) AS total_spent
FROM sales_transactions JOIN customer_master USING (customer_id)
GROUP BY ALL HAVING total_orders >= 3
ORDER BY total_spent DESC NULLS FIRST, customer_id LIMIT 10
