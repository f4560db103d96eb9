WITH months AS (
-- include: tillhouse.reports monthly_revenue_by_region
)
SELECT *, sum(monthly_revenue) OVER (PARTITION BY region ORDER BY sale_month NULLS LAST) AS running_total_sales
FROM months
