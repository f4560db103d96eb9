WITH daily AS (
    SELECT sale_date, region, sum(total_amount) AS daily_sales
    FROM sales_transactions JOIN store_master USING (store_id) GROUP BY ALL
)
SELECT *, sum(daily_sales) OVER (PARTITION BY region ORDER BY sale_date NULLS LAST) AS running_total_sales
FROM daily ORDER BY region NULLS LAST, sale_date NULLS LAST
