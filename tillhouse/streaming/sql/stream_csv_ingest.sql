WITH
-- include: tillhouse.etl delivered_records
SELECT feed, file_name, count(*) AS records, count(*) FILTER (sound) AS accepted,
       count(*) FILTER (NOT sound) AS quarantined, coalesce(sum(line_amount) FILTER (sound), 0) AS revenue
FROM (SELECT *, well_formed AND NOT (has_misfit OR lacks_required OR overflows) AS sound FROM typed)
WHERE table_name = 'sales_fact' GROUP BY 1, 2
