SELECT row_number() OVER (ORDER BY is_later, run_id, grp, raw_id, folder, @record_order()) AS row_id,
    sample_id, cgs_number, run_input, coverage, lineage, CAST(28 AS BIGINT) AS cells
FROM (SELECT *, grp > min(grp) OVER (PARTITION BY run_id) AS is_later FROM analysis_records)
