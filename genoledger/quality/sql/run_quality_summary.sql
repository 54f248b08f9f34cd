SELECT run_id, count(*) AS results, count(*) FILTER (coverage >= 90) AS passed, passed / results AS pass_rate,
    median(coverage) AS median_coverage, avg(average_depth) AS mean_depth
FROM result_coverage WHERE sample_id IS DISTINCT FROM 'NTC' GROUP BY run_id
