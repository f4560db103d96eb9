WITH
-- include: tillhouse.plans record_outcomes
, stored (table_name, highest) AS (
    SELECT 'dim_customer', max(customer_id) FROM customer_master
    UNION ALL SELECT 'dim_store', max(store_id) FROM store_master
    UNION ALL SELECT 'dim_product', max(product_id) FROM product_master
    UNION ALL SELECT 'sales_fact', max(transaction_id) FROM sales_transactions
),
added AS (
    SELECT *, if(feed = 'promo_sales', 2, 1) AS run,
           greatest(highest, 0) + row_number() OVER (PARTITION BY table_name ORDER BY run, key_value) AS new_key
    FROM outcomes JOIN stored USING (table_name) WHERE status = 'loaded'
)
SELECT r.table_name, r.key_value AS source_id, r.new_key,
       c.new_key AS customer_id, p.new_key AS product_id, s.new_key AS store_id
FROM added r
JOIN added c ON c.feed = 'customers' AND c.key_value = r.customer_id
JOIN added p ON p.feed = 'products' AND p.key_value = r.product_id
JOIN added s ON s.feed = 'stores' AND s.key_value = r.store_id
UNION ALL
SELECT table_name, key_value, new_key, NULL, NULL, NULL FROM added WHERE table_name <> 'sales_fact'
