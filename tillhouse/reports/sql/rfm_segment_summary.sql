WITH buyers AS (
-- include: tillhouse.reports rfm_segments_all
)
SELECT segment, count(*) AS customers, sum(frequency)::BIGINT AS orders, coalesce(sum(monetary), 0) AS revenue,
       round((sum(recency_days) * 1000 // count(recency_days))::DECIMAL(30) * 0.001, 2) AS avg_recency_days,
       round(((revenue * 10000000)::HUGEINT
              // (SELECT nullif(sum(monetary) * 100, 0)::HUGEINT FROM buyers))::DECIMAL(30) * 0.001, 2) AS revenue_pct
FROM buyers GROUP BY 1
