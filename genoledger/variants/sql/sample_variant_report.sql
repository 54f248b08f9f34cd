WITH changes AS (
    SELECT run_id, sample_id, feature, base_pos, snp, list(call_type) AS call_types
    FROM sample_variant_calls
    WHERE consensus AND sample_id IS NOT NULL AND variant IS NOT NULL AND @number(base_pos) IS NOT NULL GROUP BY ALL
)
SELECT run_id, sample_id, feature, count(*) AS variants, count(*) FILTER (list_contains(call_types, 'SYN')) AS silent,
    count(*) FILTER (list_contains(call_types, 'NSYN')) AS protein_changing,
    string_agg(base_pos || ':' || snp, ',' ORDER BY @number(base_pos), base_pos || ':' || snp) AS variant_list
FROM changes GROUP BY ALL
