-- Each run's core ids in the three metric tables.
SELECT DISTINCT run_id, @core_id(raw_id) AS sample_id
FROM (
    SELECT run_id, raw_id FROM cleaning_metrics
    UNION ALL SELECT run_id, raw_id FROM aligned_metrics
    UNION ALL SELECT run_id, raw_id FROM snp_metrics)
WHERE sample_id IS NOT NULL
