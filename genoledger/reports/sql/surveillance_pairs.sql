-- Every distinct pair of a result and a sheet row, in all runs.
SELECT DISTINCT *
FROM (SELECT * EXCLUDE (file_id, row_id) FROM analysis_pivot WHERE cgs_number IS NOT NULL)
LEFT JOIN (SELECT * EXCLUDE (file_id, row_id) FROM surveillance_metadata_pivot) USING (sample_id)
