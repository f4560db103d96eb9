WITH variants AS (
    SELECT transaction_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM sales_transactions) GROUP BY ALL
)
SELECT s.*, count(*) OVER (PARTITION BY transaction_id) AS copies, versions
FROM sales_transactions s JOIN variants USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY created_at, customer_id, product_id, store_id, sale_date, quantity, unit_price, total_amount,
             discount_amount, promotion_id
) = 1
