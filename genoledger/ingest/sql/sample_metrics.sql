WITH joined AS (
    SELECT run_id, grp, folder, raw_id,
        coalesce(cleaning.line_no, 0) AS cleaning_line, coalesce(counts.line_no, 0) AS snp_line,
        run_input, raw_reads, coverage, average_depth, mutations, mut_syn, mut_nsyn, subclonal, indels
    FROM (SELECT * FROM @lines(cleaning_metrics) WHERE raw_id NOT IN ('Sample', 'Sequence')) AS cleaning
    FULL JOIN paired_read_means USING (run_id, grp, folder, raw_id)
    FULL JOIN (SELECT * FROM @lines(snp_metrics) WHERE raw_id IS NOT NULL) AS counts USING (run_id, grp, folder, raw_id)
)
SELECT joined.*, run_id AS cgs_number, coalesce(genbank_reference_file, '') AS genbank_reference_file
FROM joined LEFT JOIN folder_genbank_files USING (run_id, grp, folder)
