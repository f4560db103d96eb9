WITH
-- include: tillhouse.etl delivered_records
, alone AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN has_misfit OR overflows THEN 'bad_type'
                   WHEN lacks_required THEN 'missing_required' END AS defect
    FROM typed
),
holders AS (
    SELECT * FROM alone WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY line_id) = 1
)
SELECT r.line_id, r.table_name,
       CASE WHEN r.defect IS NOT NULL THEN r.defect
            WHEN h.line_id IS NULL THEN 'duplicate_key'
            WHEN r.table_name = 'sales_fact' AND (c.line_id IS NULL OR p.line_id IS NULL OR s.line_id IS NULL)
                THEN 'unknown_reference'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', r.line_amount, NULL)::DECIMAL(12, 2) AS total_amount,
       TRY_CAST(if(status = 'loaded', r.line_amount - r.quantity * p.unit_cost::DECIMAL(22, 2), NULL)
                AS DECIMAL(12, 2)) AS profit
FROM alone r
LEFT JOIN holders h ON h.line_id = r.line_id
LEFT JOIN (FROM holders WHERE feed = 'customers') c ON c.key_value = r.customer_id
LEFT JOIN (FROM holders WHERE feed = 'products') p ON p.key_value = r.product_id
LEFT JOIN (FROM holders WHERE feed = 'stores') s ON s.key_value = r.store_id
