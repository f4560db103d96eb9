WITH
-- include: tillhouse.plans record_outcomes
, loaded AS (FROM outcomes WHERE status = 'loaded'),
sales AS (
    SELECT *, if(status IN ('malformed', 'bad_type', 'missing_required'), status, NULL) AS defect
    FROM outcomes WHERE table_name = 'sales_fact'
),
within_run AS (
    SELECT r.feed, r.key_value, r.sale_date, r.line_amount,
           TRY_CAST(r.line_amount - r.quantity * p.unit_cost::DECIMAL(22, 2) AS DECIMAL(12, 2)) AS line_profit,
           CASE WHEN r.defect IS NOT NULL THEN r.defect
                WHEN r.line_id > min(r.line_id) OVER (PARTITION BY r.feed, r.key_value, r.defect) THEN 'duplicate_key'
                WHEN c.line_id IS NULL OR p.line_id IS NULL OR s.line_id IS NULL THEN 'unknown_reference'
                ELSE 'loaded' END AS verdict
    FROM sales r
    LEFT JOIN (FROM loaded WHERE feed = 'customers') c ON c.key_value = r.customer_id
    LEFT JOIN (FROM loaded WHERE feed = 'products') p ON p.key_value = r.product_id
    LEFT JOIN (FROM loaded WHERE feed = 'stores') s ON s.key_value = r.store_id
),
settled AS (
    SELECT *, if(feed = 'promo_sales' AND verdict = 'loaded' AND count(*) OVER (PARTITION BY key_value, verdict) > 1,
                 'already_stored', verdict) AS status
    FROM within_run
)
SELECT feed, status, if(status = 'loaded', date_trunc('month', sale_date)::DATE, NULL) AS sale_month,
       count(*) AS records, sum(line_amount) FILTER (status = 'loaded') AS revenue,
       sum(line_profit) FILTER (status = 'loaded') AS profit
FROM settled GROUP BY 1, 2, 3
