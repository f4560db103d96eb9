WITH daily AS (
    SELECT store_id, sale_date, coalesce(sum(total_amount), 0) AS daily_revenue
    FROM (
        SELECT store_id, unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS sale_date
        FROM store_master
    ) LEFT JOIN sales_transactions USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT *,
       sum(daily_revenue) OVER (history RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
       sum(daily_revenue) OVER (history RANGE INTERVAL 27 DAY PRECEDING) AS revenue_28d,
       sum(daily_revenue) OVER (PARTITION BY store_id, last_day(sale_date) ORDER BY sale_date) AS month_to_date
FROM daily
WINDOW history AS (PARTITION BY store_id ORDER BY sale_date)
