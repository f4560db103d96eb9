WITH
-- include: tillhouse.etl costed_sales
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY amount DESC, store_id)::INTEGER AS position,
       store_id, store_name, amount
FROM (
    SELECT 'revenue' AS metric, store_id, sum(total_amount) AS amount FROM costed GROUP BY ALL
    UNION ALL
    SELECT 'profit', store_id, sum(profit) FROM costed GROUP BY ALL
) JOIN store_master USING (store_id)
WHERE amount IS NOT NULL QUALIFY position <= 5
