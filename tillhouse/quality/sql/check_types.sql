WITH
-- include: tillhouse.etl delivered_records
SELECT feed, column_name, count(*) FILTER (violated) AS violations
FROM (
    SELECT feed, column_name, misfit AS violated FROM fields
    UNION ALL
    SELECT feed, '*', NOT well_formed FROM records
    UNION ALL
    SELECT feed, unnest(string_split(header || ',*', ',')), false FROM feeds
)
GROUP BY ALL
