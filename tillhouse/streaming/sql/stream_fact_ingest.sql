WITH
-- include: tillhouse.etl costed_sales
SELECT date_trunc('month', sale_date)::DATE AS sale_month, store_id, count(*) AS row_count,
       count(*) - count(profit) AS rows_without_profit, sum(total_amount) AS revenue, sum(profit) AS profit
FROM costed GROUP BY 1, 2
