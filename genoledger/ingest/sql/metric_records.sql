-- Metric rows with their means printed.
SELECT run_id, grp, folder, raw_id, run_input, raw_reads, printed_coverage AS coverage, printed_depth AS average_depth,
    mutations, mut_syn, mut_nsyn, subclonal, indels, cgs_number, genbank_reference_file
FROM sample_metrics LEFT JOIN printed_means USING (run_id, grp, folder, raw_id)
