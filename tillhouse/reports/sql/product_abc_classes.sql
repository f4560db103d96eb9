WITH earned AS (
    SELECT product_id, coalesce(sum(total_amount), 0) AS revenue
    FROM product_master LEFT JOIN sales_transactions USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best AS position, sum(revenue) OVER best AS cumulative_revenue,
           sum(revenue) OVER () AS whole
    FROM earned WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position, cumulative_revenue,
       CASE WHEN position IS NULL THEN 'D'
            WHEN (cumulative_revenue - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
