-- Shared step: each known store's revenue in the months in which it recorded an amount.
store_months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month, region, sum(total_amount) AS revenue
    FROM sales_transactions JOIN store_master USING (store_id)
    WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
