-- Shared step: from rows of "history" (a sale and its as_of day), each buyer's scores and segment per day.
measured AS (
    SELECT as_of, customer_id, (as_of - max(sale_date))::INTEGER AS recency_days, count(*) AS frequency,
           sum(total_amount) AS monetary
    FROM history GROUP BY as_of, customer_id
),
scored AS (
    SELECT *,
           ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days DESC NULLS FIRST, customer_id)::INTEGER AS r_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customer_id)::INTEGER AS f_score,
           ntile(5) OVER (PARTITION BY as_of ORDER BY monetary NULLS LAST, customer_id)::INTEGER AS m_score
    FROM measured
),
segmented AS (
    SELECT *,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
                WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
                WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New'
                WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
                ELSE 'Others' END AS segment
    FROM scored
)
