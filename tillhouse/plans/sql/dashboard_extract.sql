WITH
-- include: tillhouse.etl costed_sales
SELECT grouping(sale_month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, sale_month, region, category,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS units,
       sum(total_amount) AS revenue, sum(profit) AS profit,
       round(((revenue * 100000)::HUGEINT
              // nullif(count(total_amount) * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS avg_order_value
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM costed)
LEFT JOIN store_master USING (store_id)
GROUP BY CUBE (sale_month, region, category) HAVING orders > 0
