SELECT transaction_id, sale_date, total_amount, quantity * unit_price::DECIMAL(22, 2) AS expected_amount,
       total_amount - expected_amount AS difference,
       CASE WHEN total_amount IS NULL THEN 'missing_total'
            WHEN difference = -discount_amount THEN 'net_of_discount'
            ELSE 'mismatch' END AS finding
FROM sales_transactions
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS DISTINCT FROM expected_amount
