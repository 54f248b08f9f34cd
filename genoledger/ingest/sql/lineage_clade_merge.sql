WITH clade_side AS (
    SELECT * EXCLUDE (folder, file_name, line_no, modified_at) FROM @lines(clade_calls)
    QUALIFY file_name = min(file_name) OVER (PARTITION BY run_id, grp, folder)
), lineage_side AS (
    SELECT * EXCLUDE (folder, file_name, line_no, modified_at) FROM @lines(lineage_calls)
    QUALIFY file_name = min(file_name) OVER (PARTITION BY run_id, grp, folder)
)
SELECT * FROM clade_side FULL JOIN lineage_side USING (run_id, grp, raw_id)
WHERE raw_id NOT IN ('NC_045512.2', 'NC_045512.2_v4')
