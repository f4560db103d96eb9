-- Shared steps: the records of csv_lines, their fields one per row, and the records in their types.
sale_types AS (
    SELECT ['bigint*', 'bigint*', 'bigint*', 'bigint*', 'date*', 'int*', 'money10*', 'money12'] AS types
),
feeds (feed, table_name, header, types) AS (
    VALUES
        ('customers', 'dim_customer', 'customer_id,first_name,last_name,email,city,signup_date',
         ['bigint*', 'text100*', 'text100*', 'text255', 'text100', 'date*']),
        ('stores', 'dim_store', 'store_id,store_name,city,region,manager_name',
         ['bigint*', 'text255*', 'text100', 'text50', 'text255']),
        ('products', 'dim_product', 'product_id,product_name,category,brand,unit_cost,unit_price',
         ['bigint*', 'text255*', 'text100', 'text100', 'money10*', 'money10*']),
        ('sales', 'sales_fact',
         'transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount',
         (SELECT types FROM sale_types)),
        ('promo_sales', 'sales_fact',
         'transaction_id,customer_id,product_id,store_id,date,quantity,unit_price,total_amount'
             || ',discount_amount,promotion_id',
         (SELECT types || ['money10', 'bigint'] FROM sale_types))
),
split_lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS cells
    FROM csv_lines JOIN feeds USING (feed)
    WHERE line_text <> '' AND line_text <> header
),
records AS (
    SELECT *,
           array_to_string(cells, ',') = line_text AND len(cells) = len(types)
               AND NOT regexp_matches(line_text, '[\r\n]') AS well_formed
    FROM split_lines
),
cells AS (
    SELECT line_id, feed, file_name, unnest(string_split(header, ',')) AS column_name,
           unnest(types) AS declared, unnest(cells) AS cell, unnest(range(len(types))) AS place
    FROM records WHERE well_formed
),
texts AS (
    SELECT *, rtrim(declared, '*') AS kind, suffix(declared, '*') AS required,
           nullif(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') AS content
    FROM cells
),
parsed AS (
    SELECT *,
           if(regexp_full_match(content, ' *[+-]?[0-9]+ *'), TRY_CAST(content AS BIGINT), NULL) AS whole,
           regexp_full_match(content, ' *[+-]?[0-9]+(\.[0-9]+)? *') AS is_decimal,
           if(is_decimal, TRY_CAST(content AS DECIMAL(12, 2)), NULL) AS amount,
           if(regexp_full_match(content, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(content) >= '0001',
              TRY_CAST(trim(content) AS DATE), NULL) AS calendar_day
    FROM texts
),
fields AS (
    SELECT *,
           content IS NOT NULL AND CASE kind
               WHEN 'bigint' THEN whole IS NULL
               WHEN 'int' THEN TRY_CAST(whole AS INTEGER) IS NULL
               WHEN 'date' THEN calendar_day IS NULL
               WHEN 'money12' THEN amount IS NULL
               WHEN 'money10' THEN TRY_CAST(amount AS DECIMAL(10, 2)) IS NULL
               ELSE length(content) > TRY_CAST(kind[5:] AS INTEGER)
           END AS misfit
    FROM parsed
),
field_values AS (
    SELECT line_id,
           bool_or(misfit) AS has_misfit,
           bool_or(required AND content IS NULL) AS lacks_required,
           max(whole) FILTER (place = 0) AS key_value,
           max(whole) FILTER (column_name = 'transaction_id') AS transaction_id,
           max(whole) FILTER (column_name = 'customer_id') AS customer_id,
           max(whole) FILTER (column_name = 'product_id') AS product_id,
           max(whole) FILTER (column_name = 'store_id') AS store_id,
           max(whole) FILTER (column_name = 'promotion_id') AS promotion_id,
           max(calendar_day) FILTER (column_name = 'date') AS sale_date,
           TRY_CAST(max(whole) FILTER (column_name = 'quantity') AS INTEGER) AS quantity,
           TRY_CAST(max(amount) FILTER (column_name = 'unit_price') AS DECIMAL(10, 2)) AS unit_price,
           TRY_CAST(max(amount) FILTER (column_name = 'unit_cost') AS DECIMAL(10, 2)) AS unit_cost,
           TRY_CAST(max(amount) FILTER (column_name = 'discount_amount') AS DECIMAL(10, 2)) AS discount_amount,
           max(amount) FILTER (column_name = 'total_amount') AS total_amount,
           max(content) FILTER (column_name = 'product_name') AS product_name,
           max(content) FILTER (column_name = 'category') AS category,
           max(content) FILTER (column_name = 'brand') AS brand
    FROM fields GROUP BY line_id
),
typed AS (
    SELECT line_id, feed, file_name, table_name, well_formed, field_values.* EXCLUDE (line_id),
           quantity * unit_price::DECIMAL(22, 2) AS line_amount,
           coalesce(abs(line_amount) >= 10000000000, false) AS overflows
    FROM records LEFT JOIN field_values USING (line_id)
)
