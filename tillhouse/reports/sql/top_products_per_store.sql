SELECT store_name, product_name, sum(total_amount) AS product_revenue
FROM sales_transactions JOIN product_master USING (product_id) JOIN store_master USING (store_id)
GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY store_name ORDER BY product_revenue DESC NULLS FIRST) <= 3
ORDER BY 1 NULLS LAST, 3 DESC NULLS FIRST, 2 NULLS LAST
