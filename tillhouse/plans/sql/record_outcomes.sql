-- Shared steps: the typed records of csv_lines with the status that a checked full load gives them.
-- include: tillhouse.etl delivered_records
, full_load AS (
-- include: tillhouse.plans load_with_quarantine
),
outcomes AS (
    SELECT typed.*, status, profit FROM typed JOIN full_load USING (line_id)
)
