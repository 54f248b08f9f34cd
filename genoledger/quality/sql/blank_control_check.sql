WITH evidence AS (
    SELECT run_id, IF(@core_id(raw_id) = 'NTC', @number(coverage), NULL) AS covered FROM @lines(aligned_metrics)
    UNION ALL BY NAME
    SELECT run_id, IF(consensus, variant, NULL) AS fixed, IF(NOT consensus, variant, NULL) AS minor
    FROM sample_variant_calls WHERE sample_id = 'NTC'
)
SELECT run_id, max(covered) AS control_coverage, count(DISTINCT fixed) AS control_variants,
    count(DISTINCT minor) AS control_minor_variants,
    CASE WHEN control_coverage > 10 OR control_variants > 0 OR control_minor_variants > 2 THEN 'contaminated'
        WHEN control_minor_variants > 0 THEN 'traces'
        WHEN control_coverage IS NULL THEN 'unchecked' ELSE 'clean' END AS status
FROM evidence GROUP BY run_id
