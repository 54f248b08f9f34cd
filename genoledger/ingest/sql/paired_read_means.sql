SELECT run_id, grp, folder, raw_id, read_lines, coverage, average_depth
FROM (SELECT run_id, grp, folder, raw_id, count(*) AS read_lines FROM @lines(aligned_metrics) GROUP BY ALL)
LEFT JOIN printed_means USING (run_id, grp, folder, raw_id)
WHERE raw_id IS NOT NULL
