WITH
-- include: tillhouse.etl costed_sales
SELECT date_trunc('month', sale_date)::DATE AS sale_month, nullif(region, '') AS region, count(*) AS row_count,
       sum(total_amount) AS monthly_revenue, sum(profit) AS monthly_profit
FROM costed JOIN store_master USING (store_id) GROUP BY 1, 2
