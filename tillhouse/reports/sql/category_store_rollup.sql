WITH levels AS (
    SELECT category AS raw_category, store_name AS raw_store, grouping(category, store_name) AS depth,
           sum(quantity)::BIGINT AS total_quantity_sold, sum(total_amount) AS total_revenue
    FROM sales_transactions JOIN product_master USING (product_id) JOIN store_master USING (store_id)
    GROUP BY GROUPING SETS ((category, store_name), (category), ())
)
SELECT ifnull(raw_category, 'ALL CATEGORIES') AS category, ifnull(raw_store, 'ALL STORES') AS store_name,
       total_quantity_sold, total_revenue
FROM levels ORDER BY raw_category NULLS LAST, raw_store NULLS LAST, depth
