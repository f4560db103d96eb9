WITH lines AS (
    SELECT 'region' AS breakdown, region, NULL::VARCHAR AS category, sale_date, total_amount
    FROM sales_transactions JOIN store_master USING (store_id)
    UNION ALL
    SELECT 'category', NULL, category, sale_date, total_amount
    FROM sales_transactions JOIN product_master USING (product_id)
    UNION ALL
    SELECT 'both', region, category, sale_date, total_amount
    FROM sales_transactions JOIN product_master USING (product_id) JOIN store_master USING (store_id)
),
months AS (
    SELECT breakdown, region, category, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(total_amount) AS monthly_revenue
    FROM lines WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT *,
       lag(monthly_revenue) OVER (PARTITION BY breakdown, region, category ORDER BY sale_month) AS prev_month_revenue,
       round((((monthly_revenue - prev_month_revenue) * 10000000)::HUGEINT
              // nullif(prev_month_revenue * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS growth_pct
FROM months
