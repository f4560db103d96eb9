SELECT sale_month, category,
       row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id)::INTEGER AS position,
       product_id, revenue
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, category, product_id, sum(total_amount) AS revenue
    FROM sales_transactions JOIN product_master USING (product_id)
    WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 3
