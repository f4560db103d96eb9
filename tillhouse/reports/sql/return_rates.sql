SELECT category, brand,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       coalesce(-sum(total_amount) FILTER (quantity < 0), 0) AS refunded,
       round((units_returned::HUGEINT * 100000 // nullif(units_sold, 0))::DECIMAL(30) * 0.001, 2) AS return_pct
FROM sales_transactions JOIN product_master USING (product_id) GROUP BY 1, 2
