-- The surveillance report of every run.
SELECT cgs_number, sample_id, sample_id AS sample_id2, string_agg(sex, ',' ORDER BY sex) AS sex,
    list_aggregate(list_sort(list(DISTINCT COLUMNS(* EXCLUDE (cgs_number, sample_id, sex)))), 'string_agg', ',')
FROM surveillance_pairs GROUP BY cgs_number, sample_id
