WITH
-- include: tillhouse.reports store_months
, ranked AS (
    SELECT *, rank() OVER (PARTITION BY region, sale_month ORDER BY revenue DESC)::INTEGER AS region_rank
    FROM store_months
)
SELECT later.*, earlier.region_rank AS prev_rank, earlier.region_rank - later.region_rank AS places_gained
FROM ranked later
LEFT JOIN ranked earlier
    ON earlier.store_id = later.store_id AND earlier.sale_month + INTERVAL 1 MONTH = later.sale_month
