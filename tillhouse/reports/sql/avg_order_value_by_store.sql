SELECT store_name,
       round(((sum(total_amount) * 100000)::HUGEINT
              // nullif(count(total_amount) * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS avg_order_value
FROM sales_transactions JOIN store_master USING (store_id)
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST
