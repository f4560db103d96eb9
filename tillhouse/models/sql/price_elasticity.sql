WITH points AS (
    SELECT category, ln(s.unit_price / p.unit_price) AS x, ln(quantity) AS y
    FROM sales_transactions s JOIN product_master p USING (product_id)
    WHERE quantity > 0 AND s.unit_price > 0 AND p.unit_price > 0
)
SELECT category, count(*) AS observations,
       if(max(x) - min(x) < 0.000001, NULL, covar_pop(y, x) / var_pop(x)) AS elasticity,
       avg(y) - elasticity * avg(x) AS intercept
FROM points GROUP BY category
