WITH
-- include: tillhouse.etl delivered_records
SELECT product_id, product_name, category, brand, unit_cost, unit_price
FROM typed WHERE feed = 'products' AND well_formed
