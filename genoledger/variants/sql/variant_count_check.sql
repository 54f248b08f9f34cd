WITH counted AS (
    SELECT run_id, grp, folder, raw_id,
        count(DISTINCT variant) FILTER (consensus AND call_type = 'SYN') AS syn,
        count(DISTINCT variant) FILTER (consensus AND call_type = 'NSYN') AS nsyn,
        count(DISTINCT variant) FILTER (consensus AND call_type IN ('DEL', 'INS')) AS gaps,
        count(DISTINCT variant) FILTER (NOT consensus) AS minor
    FROM sample_variant_calls GROUP BY ALL
), reported AS (
    SELECT * FROM @lines(snp_metrics) WHERE raw_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, grp, folder, raw_id)
)
SELECT run_id, grp, folder, raw_id, coalesce(syn, 0) AS counted_syn, coalesce(nsyn, 0) AS counted_nsyn,
    coalesce(gaps, 0) AS counted_indels, coalesce(minor, 0) AS counted_minor, mut_syn, mut_nsyn, indels, subclonal,
    CASE WHEN line_no IS NULL THEN 'no_metrics' WHEN syn IS NULL THEN 'no_calls'
        WHEN @number(mut_syn) = syn AND @number(mut_nsyn) = nsyn AND @number(indels) = gaps
            AND @number(subclonal) = minor THEN 'agree'
        ELSE 'differ' END AS status
FROM counted FULL JOIN reported USING (run_id, grp, folder, raw_id)
