SELECT row_number() OVER (
           ORDER BY created_at, transaction_id, customer_id, product_id, store_id, sale_date, quantity,
                    unit_price, total_amount, discount_amount, promotion_id
       ) AS sale_key, *
FROM sales_transactions
