WITH
-- include: tillhouse.etl delivered_records
SELECT line_id, transaction_id, customer_id, product_id, store_id, sale_date, quantity, unit_price, total_amount
FROM typed WHERE table_name = 'sales_fact' AND well_formed
