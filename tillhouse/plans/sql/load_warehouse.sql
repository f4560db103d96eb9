WITH
-- include: tillhouse.etl delivered_records
, loaded AS (
    SELECT r.table_name, r.well_formed, r.total_amount,
           TRY_CAST(r.total_amount - r.quantity * p.unit_cost::DECIMAL(22, 2) AS DECIMAL(12, 2)) AS profit
    FROM typed r
    LEFT JOIN (FROM typed WHERE feed = 'products') p ON p.product_id = if(r.feed = 'products', NULL, r.product_id)
)
SELECT table_name, count(*) FILTER (well_formed) AS row_count, count(*) FILTER (NOT well_formed) AS skipped_records,
       sum(total_amount) AS total_revenue, sum(profit) AS total_profit
FROM (SELECT DISTINCT table_name FROM feeds) LEFT JOIN loaded USING (table_name)
GROUP BY 1
