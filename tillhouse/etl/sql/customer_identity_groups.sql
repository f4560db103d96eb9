-- DuckDB lower-cases letter by letter, so the two rules of full Unicode lower-casing are spelt out:
-- a dotted capital I keeps its dot, and a sigma that ends a word takes its final form.
WITH RECURSIVE folded AS (
    SELECT customer_id,
           nullif(lower(regexp_replace(replace(trim(COLUMNS(['email', 'first_name', 'last_name', 'city']), ' '),
                                               'İ', 'i' || chr(775)),
                                       '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '')
    FROM customer_master
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM folded a JOIN folded b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id FROM folded a JOIN folded b USING (first_name, last_name, city)
),
reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customer_master
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON reached = one
),
people AS (SELECT customer_id, min(reached) AS person_id FROM reachable GROUP BY ALL)
SELECT customer_id, person_id, count(*) OVER person AS accounts, min(signup_date) OVER person AS first_signup
FROM people JOIN customer_master USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
