WITH
-- include: tillhouse.etl costed_sales
, lines AS (
    SELECT 'category' AS breakdown, category AS member, quantity, total_amount, profit FROM costed
    UNION ALL
    SELECT 'brand', brand, quantity, total_amount, profit FROM costed
    UNION ALL
    SELECT 'region', region, quantity, total_amount, profit FROM costed JOIN store_master USING (store_id)
)
SELECT breakdown, member, sum(total_amount) AS revenue, sum(lines.profit) AS profit,
       round(((sum(lines.profit) * 10000000)::HUGEINT
              // nullif(revenue * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS margin_pct,
       count(*) FILTER (quantity > 0 AND lines.profit < 0) AS loss_rows
FROM lines WHERE lines.profit IS NOT NULL GROUP BY 1, 2
