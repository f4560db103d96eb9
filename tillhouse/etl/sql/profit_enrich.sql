WITH
-- include: tillhouse.etl costed_sales
SELECT transaction_id, customer_id, product_id, store_id, sale_date, quantity, unit_price, total_amount, profit
FROM costed
