WITH RECURSIVE
-- include: tillhouse.reports basket_contents
, needed AS (SELECT greatest(5, max(basket) / 1000) AS baskets FROM contents),
sets (ids, holders) AS (
    SELECT [product_id], list(basket) FROM contents GROUP BY product_id HAVING count(*) >= (FROM needed)
    UNION ALL
    SELECT ids || [product_id], list(basket)
    FROM (SELECT ids, unnest(holders) AS basket FROM sets) JOIN contents USING (basket)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id HAVING count(*) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, len(holders) AS baskets FROM sets
