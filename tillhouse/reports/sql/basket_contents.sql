-- Shared step: the distinct products of every basket.
contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, created_at) AS basket, product_id
    FROM sales_transactions
    WHERE quantity > 0 AND COLUMNS(['customer_id', 'store_id', 'created_at', 'product_id']) IS NOT NULL
)
