WITH
-- include: tillhouse.etl delivered_records
SELECT source, key_value, count(*) AS row_count
FROM (
    SELECT table_name AS source, key_value FROM typed WHERE well_formed
    UNION ALL
    SELECT 'sales_transactions', transaction_id FROM sales_transactions
)
GROUP BY source, key_value HAVING count(*) > 1 OR key_value IS NULL
