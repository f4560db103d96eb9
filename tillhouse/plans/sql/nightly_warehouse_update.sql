WITH fact AS (
-- include: tillhouse.plans merge_sales_corrections
),
customers AS (
-- include: tillhouse.plans upsert_customers
),
newest AS (
    SELECT DISTINCT ON (product_id) product_id, unit_cost AS new_cost
    FROM cost_updates WHERE unit_cost IS NOT NULL AND effective_date <= '2024-12-31'
    ORDER BY effective_date DESC, update_id DESC
),
costs AS (
    SELECT product_id, coalesce(new_cost, unit_cost)::DECIMAL(22, 2) AS unit_cost
    FROM product_master LEFT JOIN newest USING (product_id)
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, region, count(*) AS orders,
       count(*) FILTER (corrected) AS corrected_rows, count(DISTINCT c.customer_id) AS buyers,
       sum(total_amount) AS revenue, sum(TRY_CAST(total_amount - quantity * unit_cost AS DECIMAL(12, 2))) AS profit
FROM fact f
LEFT JOIN store_master USING (store_id)
LEFT JOIN costs USING (product_id)
LEFT JOIN customers c ON c.customer_id = f.customer_id
GROUP BY 1, 2
