SELECT *, NULL::TIMESTAMP AS changed_at FROM customer_master ANTI JOIN customer_updates USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email, city, signup_date, changed_at
FROM (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY changed_at DESC, update_id DESC)
WHERE NOT is_deleted
