SELECT date_trunc('month', sale_date)::DATE AS sale_month,
       if(s.customer_id IS NULL, 'missing', if(c.customer_id IS NULL, 'unknown', 'known')) AS customer_state,
       if(s.product_id IS NULL, 'missing', if(p.product_id IS NULL, 'unknown', 'known')) AS product_state,
       if(s.store_id IS NULL, 'missing', if(t.store_id IS NULL, 'unknown', 'known')) AS store_state,
       count(*) AS row_count, sum(total_amount) AS revenue
FROM sales_transactions s
LEFT JOIN customer_master c ON c.customer_id = s.customer_id
LEFT JOIN product_master p ON p.product_id = s.product_id
LEFT JOIN store_master t ON t.store_id = s.store_id
GROUP BY ALL
