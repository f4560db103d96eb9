WITH costs AS (
    SELECT product_id, effective_date, arg_max(unit_cost, update_id) AS unit_cost
    FROM cost_updates WHERE unit_cost IS NOT NULL GROUP BY ALL
),
in_force AS (
    SELECT s.product_id, s.sale_date, max(effective_date) AS since, arg_max(unit_cost, effective_date) AS unit_cost
    FROM (SELECT DISTINCT product_id, sale_date FROM sales_transactions) s
    JOIN costs c ON c.product_id = s.product_id AND c.effective_date <= s.sale_date
    GROUP BY ALL
)
SELECT s.transaction_id, s.product_id, s.sale_date, s.quantity, s.total_amount,
       coalesce(f.unit_cost, p.unit_cost) AS unit_cost, f.since AS cost_since,
       TRY_CAST(s.total_amount - s.quantity * coalesce(f.unit_cost, p.unit_cost)::DECIMAL(22, 2)
                AS DECIMAL(12, 2)) AS profit
FROM sales_transactions s
LEFT JOIN in_force f USING (product_id, sale_date)
LEFT JOIN product_master p USING (product_id)
