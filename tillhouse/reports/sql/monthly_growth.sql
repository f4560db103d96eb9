WITH months AS (
-- include: tillhouse.reports monthly_revenue
)
SELECT *, round((((monthly_revenue - prev_month_revenue) * 100000)::HUGEINT
                 // nullif(prev_month_revenue * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS growth_pct
FROM (SELECT *, lag(monthly_revenue) OVER (ORDER BY sale_month NULLS LAST) AS prev_month_revenue FROM months)
ORDER BY ALL
