-- Shared step: every sale with its product's attributes and its profit at the current cost.
costed AS (
    SELECT s.*, p.category, p.brand,
           TRY_CAST(s.total_amount - s.quantity * p.unit_cost::DECIMAL(22, 2) AS DECIMAL(12, 2)) AS profit
    FROM sales_transactions s LEFT JOIN product_master p USING (product_id)
)
