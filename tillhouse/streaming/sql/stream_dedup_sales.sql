SELECT DISTINCT * EXCLUDE (created_at) FROM sales_transactions
