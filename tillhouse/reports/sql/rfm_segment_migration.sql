WITH history AS (
    SELECT * FROM (SELECT *, unnest([DATE '2024-07-01', DATE '2025-01-01']) AS as_of FROM sales_transactions)
    WHERE sale_date < as_of
),
-- include: tillhouse.reports segmented_buyers
SELECT coalesce(earlier.segment, 'No purchase') AS from_segment, later.segment AS to_segment,
       count(DISTINCT customer_id) AS customers, coalesce(sum(total_amount), 0) AS period_revenue
FROM (FROM segmented WHERE as_of = '2025-01-01') later
JOIN customer_master USING (customer_id)
LEFT JOIN (FROM segmented WHERE as_of = '2024-07-01') earlier USING (customer_id)
LEFT JOIN (FROM sales_transactions WHERE sale_date BETWEEN '2024-07-01' AND '2024-12-31') USING (customer_id)
GROUP BY ALL
