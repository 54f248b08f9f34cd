SELECT sample_id, run_id, grp, folder, raw_id, coverage, average_depth,
    count(*) OVER (PARTITION BY sample_id) AS results, count(DISTINCT run_id) OVER (PARTITION BY sample_id) AS runs
FROM result_coverage WHERE sample_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id
    ORDER BY coverage DESC NULLS LAST, average_depth DESC NULLS LAST, (run_id, grp, folder, raw_id) DESC) = 1
