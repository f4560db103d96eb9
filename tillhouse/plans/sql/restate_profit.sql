WITH newest AS (
    SELECT DISTINCT ON (product_id) product_id, unit_cost AS new_cost
    FROM cost_updates WHERE unit_cost IS NOT NULL AND effective_date <= '2024-12-31'
    ORDER BY effective_date DESC, update_id DESC
)
SELECT product_id, unit_cost AS old_cost, new_cost, count(transaction_id) AS sale_rows,
       sum(TRY_CAST(total_amount - quantity * unit_cost::DECIMAL(22, 2) AS DECIMAL(12, 2))) AS old_profit,
       sum(TRY_CAST(total_amount - quantity * new_cost::DECIMAL(22, 2) AS DECIMAL(12, 2))) AS new_profit
FROM product_master JOIN newest USING (product_id) LEFT JOIN sales_transactions USING (product_id)
WHERE unit_cost IS DISTINCT FROM new_cost GROUP BY 1, 2, 3
