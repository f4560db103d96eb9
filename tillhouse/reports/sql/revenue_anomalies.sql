WITH daily AS (
    SELECT region, sale_date, coalesce(sum(total_amount), 0) AS revenue
    FROM (
        SELECT *, unnest(range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS sale_date
        FROM store_master
    ) LEFT JOIN sales_transactions USING (store_id, sale_date)
    GROUP BY ALL
),
compared AS (
    SELECT tested.region, tested.sale_date, tested.revenue, list_sort(list(earlier.revenue))[4] AS usual_revenue
    FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49]) AS back FROM daily WHERE sale_date >= '2023-02-19') tested
    JOIN daily earlier
        ON earlier.region IS NOT DISTINCT FROM tested.region AND earlier.sale_date = tested.sale_date - back
    GROUP BY ALL
)
SELECT *, if(revenue > usual_revenue, 'high', 'low') AS direction
FROM compared WHERE usual_revenue > 0 AND (revenue > 2 * usual_revenue OR 2 * revenue < usual_revenue)
