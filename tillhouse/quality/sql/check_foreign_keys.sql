SELECT constraint_name, key_value, count(*) AS row_count
FROM (
    SELECT 'fk_customer' AS constraint_name, customer_id AS key_value
    FROM sales_transactions ANTI JOIN customer_master USING (customer_id)
    UNION ALL
    SELECT 'fk_product', product_id FROM sales_transactions ANTI JOIN product_master USING (product_id)
    UNION ALL
    SELECT 'fk_store', store_id FROM sales_transactions ANTI JOIN store_master USING (store_id)
)
WHERE key_value IS NOT NULL GROUP BY ALL
