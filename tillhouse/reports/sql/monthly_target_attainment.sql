WITH months AS (
-- include: tillhouse.reports monthly_revenue_by_region
),
matched AS (
    SELECT t.*, coalesce(monthly_revenue, 0) AS actual_sales
    FROM region_targets t
    LEFT JOIN months m ON m.region = t.region AND m.sale_month = date_trunc('month', t.target_month)
)
SELECT *, actual_sales - monthly_target AS variance,
       round(((actual_sales * 10000000)::HUGEINT
              // nullif(monthly_target * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS achievement_pct,
       (sum(monthly_target) OVER so_far)::BIGINT AS ytd_target, sum(actual_sales) OVER so_far AS ytd_sales
FROM matched
WINDOW so_far AS (PARTITION BY region, year(target_month) ORDER BY target_month)
