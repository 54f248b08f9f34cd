SELECT *, IF(raw_id IS NULL, 'no_raw_id', 'no_core_id') AS reason FROM (
    SELECT 'cleaning' AS kind, run_id, grp, folder, line_no, raw_id FROM @lines(cleaning_metrics)
    WHERE coalesce(raw_id, '') NOT IN ('Sample', 'Sequence')
    UNION ALL SELECT 'aligned', run_id, grp, folder, line_no, raw_id FROM @lines(aligned_metrics)
    UNION ALL SELECT 'snp', run_id, grp, folder, line_no, raw_id FROM @lines(snp_metrics)
    UNION ALL SELECT 'lineage', run_id, grp, folder, line_no, raw_id FROM @lines(lineage_calls)
    QUALIFY file_name = min(file_name) OVER (PARTITION BY run_id, grp, folder)
    UNION ALL SELECT 'clade', run_id, grp, folder, line_no, raw_id FROM @lines(clade_calls)
    QUALIFY file_name = min(file_name) OVER (PARTITION BY run_id, grp, folder))
WHERE @core_id(raw_id) IS NULL
