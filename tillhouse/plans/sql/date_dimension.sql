SELECT d AS date_id, d AS full_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, monthname(d) AS month_name, day(d)::INTEGER AS day_of_month,
       isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS d
    FROM sales_transactions
)
