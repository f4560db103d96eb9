-- include: tillhouse.reports rfm_segments_all
ORDER BY monetary DESC NULLS FIRST, customer_id LIMIT 20
