WITH daily AS (
    SELECT product_id, sale_date, sum(quantity)::DOUBLE AS size,
           (sale_date - lag(sale_date, 1, DATE '2022-12-31') OVER history)::DOUBLE AS gap
    FROM sales_transactions
    WHERE product_id IS NOT NULL AND quantity > 0 AND year(sale_date) IN (2023, 2024)
    GROUP BY product_id, sale_date
    WINDOW history AS (PARTITION BY product_id ORDER BY sale_date)
)
SELECT product_id, count(*) AS demand_days,
       list_reduce(list(size ORDER BY sale_date), lambda old, day: 0.9 * old + 0.1 * day) AS smoothed_size,
       list_reduce(list(gap ORDER BY sale_date), lambda old, day: 0.9 * old + 0.1 * day) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_demand
FROM daily GROUP BY product_id
