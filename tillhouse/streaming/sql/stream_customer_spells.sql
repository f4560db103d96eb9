WITH daily AS (
    SELECT customer_id, sale_date, count(*) AS orders, sum(total_amount) AS revenue,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM sales_transactions WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, sum(orders)::BIGINT AS orders,
       coalesce(sum(revenue), 0) AS revenue, DATE '2025-01-01' - last_sale > 90 AS lapsed
FROM (SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell FROM daily)
GROUP BY customer_id, spell
