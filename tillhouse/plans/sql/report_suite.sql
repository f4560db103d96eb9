SELECT 'total_revenue' AS report_name, count(*) AS row_count,
       sum(total_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports total_revenue
)
UNION ALL
SELECT 'monthly_revenue' AS report_name, count(*) AS row_count,
       sum(monthly_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports monthly_revenue
)
UNION ALL
SELECT 'monthly_growth' AS report_name, count(*) AS row_count,
       sum(growth_pct)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports monthly_growth
)
UNION ALL
SELECT 'running_revenue_by_region' AS report_name, count(*) AS row_count,
       sum(running_total_sales)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports running_revenue_by_region
)
UNION ALL
SELECT 'top_products_by_quantity' AS report_name, count(*) AS row_count,
       sum(total_quantity_sold)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports top_products_by_quantity
)
UNION ALL
SELECT 'top_products_by_revenue' AS report_name, count(*) AS row_count,
       sum(total_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports top_products_by_revenue
)
UNION ALL
SELECT 'top_products_per_store' AS report_name, count(*) AS row_count,
       sum(product_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports top_products_per_store
)
UNION ALL
SELECT 'category_store_rollup' AS report_name, count(*) AS row_count,
       sum(total_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports category_store_rollup
)
UNION ALL
SELECT 'monthly_revenue_by_region' AS report_name, count(*) AS row_count,
       sum(monthly_revenue)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports monthly_revenue_by_region
)
UNION ALL
SELECT 'avg_order_value_by_store' AS report_name, count(*) AS row_count,
       sum(avg_order_value)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports avg_order_value_by_store
)
UNION ALL
SELECT 'frequent_buyers' AS report_name, count(*) AS row_count,
       sum(total_spent)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports frequent_buyers
)
UNION ALL
SELECT 'cohort_retention' AS report_name, count(*) AS row_count,
       sum(m1_retention_pct)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports cohort_retention
)
UNION ALL
SELECT 'rfm_segments' AS report_name, count(*) AS row_count,
       sum(monetary)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports rfm_segments
)
UNION ALL
SELECT 'target_vs_actual' AS report_name, count(*) AS row_count,
       sum(variance)::DECIMAL(38, 2) AS control_total FROM (
-- include: tillhouse.reports target_vs_actual
)
