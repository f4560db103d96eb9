WITH years AS (
    SELECT product_id, category,
           sum(quantity) FILTER (year(sale_date) = 2023)::BIGINT AS q0,
           sum(quantity) FILTER (year(sale_date) = 2024)::BIGINT AS q1,
           sum(total_amount) FILTER (year(sale_date) = 2023) AS r0,
           sum(total_amount) FILTER (year(sale_date) = 2024) AS r1
    FROM sales_transactions JOIN product_master USING (product_id)
    WHERE quantity > 0 AND total_amount IS NOT NULL AND year(sale_date) IN (2023, 2024) GROUP BY ALL
),
effects AS (
    SELECT *, round((((q1 - q0) * r0 * 100000)::HUGEINT
                     // nullif(q0 * 100, 0)::HUGEINT)::DECIMAL(30) * 0.001, 2) AS volume
    FROM years
)
SELECT category, coalesce(sum(r0), 0) AS revenue_2023, coalesce(sum(r1), 0) AS revenue_2024,
       coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(r1 - r0 - volume), 0) AS price_effect,
       coalesce(sum(r1) FILTER (q0 IS NULL), 0) AS new_product_effect,
       coalesce(sum(-r0) FILTER (q1 IS NULL), 0) AS lost_product_effect
FROM effects GROUP BY 1
