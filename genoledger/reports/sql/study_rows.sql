-- The study report of every run.
WITH pairs AS (
    SELECT * FROM (SELECT * EXCLUDE (file_id, row_id, fasta_path) FROM analysis_pivot WHERE cgs_number IS NOT NULL)
    LEFT JOIN (SELECT * EXCLUDE (file_id, row_id) FROM study_metadata_pivot) USING (sample_id)
)
SELECT cgs_number, sample_id, sample_id AS sample_id2,
    list_aggregate(list_sort(list(DISTINCT COLUMNS(* EXCLUDE (cgs_number, sample_id)))), 'string_agg', ',')
FROM pairs GROUP BY cgs_number, sample_id
