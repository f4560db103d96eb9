WITH
-- include: tillhouse.reports basket_contents
, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM contents),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
           a.holding AS baskets_a, b.holding AS baskets_b
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY ALL HAVING baskets >= 3
)
SELECT *, baskets / baskets_a AS confidence,
       baskets * (SELECT max(basket) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
