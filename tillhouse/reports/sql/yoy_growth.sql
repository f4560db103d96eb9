WITH months AS (
-- include: tillhouse.reports monthly_revenue
)
SELECT later.*, earlier.monthly_revenue AS prev_year_revenue,
       round((((later.monthly_revenue - prev_year_revenue) * 10000000)::HUGEINT
              // nullif(prev_year_revenue * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS yoy_growth_pct
FROM months later LEFT JOIN months earlier ON earlier.sale_month + INTERVAL 1 YEAR = later.sale_month
WHERE later.sale_month IS NOT NULL
