SELECT s.transaction_id, s.product_id, s.quantity,
       coalesce(s.unit_price, p.unit_price) AS unit_price,
       s.unit_price IS NULL AND p.unit_price IS NOT NULL AS price_filled,
       TRY_CAST(s.quantity * coalesce(s.unit_price, p.unit_price)::DECIMAL(22, 2) AS DECIMAL(12, 2)) AS total_amount
FROM sales_transactions s LEFT JOIN product_master p USING (product_id)
