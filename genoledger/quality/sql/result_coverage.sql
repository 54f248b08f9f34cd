-- Each result's mean coverage and depth over the cells that are numbers.
SELECT run_id, grp, folder, raw_id, @core_id(raw_id) AS sample_id,
    sum(covered) / count(covered) / 1e9 AS coverage, sum(depth) / count(depth) / 1e9 AS average_depth
FROM (SELECT *, @billionths(coverage) AS covered, @billionths(average_depth) AS depth FROM @lines(aligned_metrics))
WHERE raw_id IS NOT NULL GROUP BY run_id, grp, folder, raw_id
