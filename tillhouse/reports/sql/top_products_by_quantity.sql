SELECT product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM sales_transactions JOIN product_master USING (product_id)
GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST LIMIT 5
