WITH
-- include: tillhouse.etl delivered_records
SELECT feed, file_name, column_name,
       CASE count(content)
           WHEN 0 THEN 'empty'
           WHEN count(whole) THEN 'bigint'
           WHEN count(*) FILTER (is_decimal) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(*) AS records, count(*) - count(content) AS null_fields
FROM fields GROUP BY feed, file_name, column_name
