WITH nulls AS (
    SELECT 'customer_master' AS table_name,
           count(*) - count(COLUMNS(['customer_id', 'first_name', 'last_name', 'signup_date']))
    FROM customer_master
    UNION ALL BY NAME
    SELECT 'store_master' AS table_name, count(*) - count(COLUMNS(['store_id', 'store_name'])) FROM store_master
    UNION ALL BY NAME
    SELECT 'product_master' AS table_name,
           count(*) - count(COLUMNS(['product_id', 'product_name', 'unit_cost', 'unit_price']))
    FROM product_master
    UNION ALL BY NAME
    SELECT 'sales_transactions' AS table_name,
           count(*) - count(COLUMNS(['transaction_id', 'customer_id', 'product_id', 'store_id', 'sale_date',
                                     'quantity', 'unit_price']))
    FROM sales_transactions
)
SELECT * FROM nulls UNPIVOT (violations FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
