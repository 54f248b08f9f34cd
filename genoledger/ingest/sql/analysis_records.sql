SELECT run_id, grp, folder, raw_id, @core_id(raw_id) AS sample_id, * EXCLUDE (run_id, grp, folder, raw_id)
FROM (SELECT * FROM metric_records FULL JOIN lineage_clade_merge USING (run_id, grp, raw_id))
WHERE contains(raw_id, '_')
