WITH
-- include: tillhouse.etl delivered_records
SELECT line_id, feed, transaction_id,
       if(feed = 'sales', 0, discount_amount)::DECIMAL(10, 2) AS discount_amount,
       promotion_id, TIMESTAMP '2025-01-01' AS created_at
FROM typed WHERE table_name = 'sales_fact' AND well_formed
