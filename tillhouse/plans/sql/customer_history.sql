WITH events AS (
    SELECT *, NULL::TIMESTAMP AS changed_at, false AS is_deleted FROM customer_master
    UNION ALL BY NAME
    (SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_updates ORDER BY update_id DESC)
),
states AS (
    SELECT *, if(is_deleted, NULL, [first_name, last_name, email, city, signup_date::VARCHAR]) AS state FROM events
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST))::INTEGER AS version,
       first_name, last_name, email, city, signup_date, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM periods WHERE NOT is_deleted
