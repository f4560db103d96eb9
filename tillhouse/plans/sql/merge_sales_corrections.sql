SELECT transaction_id, customer_id, product_id, store_id, sale_date, quantity, unit_price, total_amount,
       false AS corrected
FROM sales_transactions ANTI JOIN sales_corrections USING (transaction_id)
UNION ALL
SELECT transaction_id, customer_id, product_id, store_id, sale_date, quantity, unit_price, total_amount, true
FROM (SELECT DISTINCT ON (transaction_id) * FROM sales_corrections ORDER BY corrected_at DESC, correction_id DESC)
WHERE NOT is_void
