WITH
-- include: tillhouse.etl costed_sales
SELECT promotion_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS orders,
       count(DISTINCT customer_id) AS buyers, sum(total_amount) AS gross_revenue, sum(given) AS discount,
       sum(total_amount - given) AS net_revenue, sum(profit - given) AS net_profit
FROM (SELECT *, coalesce(discount_amount, 0) AS given FROM costed) GROUP BY 1
