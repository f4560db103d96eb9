WITH history AS (SELECT *, DATE '2025-01-01' AS as_of FROM sales_transactions),
-- include: tillhouse.reports segmented_buyers
SELECT customer_id, first_name, last_name, segmented.* EXCLUDE (as_of, customer_id)
FROM segmented JOIN customer_master USING (customer_id)
