WITH
-- include: tillhouse.reports store_months
, compared AS (
    SELECT later.region, later.sale_month, count(*) AS comparable_stores,
           sum(later.revenue) AS revenue, sum(earlier.revenue) AS prev_year_revenue
    FROM store_months later
    JOIN store_months earlier
        ON earlier.store_id = later.store_id AND earlier.sale_month + INTERVAL 1 YEAR = later.sale_month
    GROUP BY ALL
)
SELECT *, round((((revenue - prev_year_revenue) * 10000000)::HUGEINT
                 // nullif(prev_year_revenue * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS growth_pct
FROM compared
