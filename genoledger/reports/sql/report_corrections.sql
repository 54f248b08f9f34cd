WITH times AS (
    SELECT file_id, max(attr_val) AS loaded_at
    FROM stored_cells WHERE store_name = 'metadata' AND attr_id = 'TIMESTAMP' GROUP BY ALL
), results AS (
    SELECT * EXCLUDE (file_id, row_id), min(loaded_at) OVER (PARTITION BY cgs_number) AS issued_at
    FROM analysis_pivot LEFT JOIN times USING (file_id) WHERE cgs_number IS NOT NULL
), sheet_rows AS (
    SELECT cgs_number, issued_at, sheet.* EXCLUDE (file_id, row_id, "timestamp"),
        results.loaded_at <= issued_at AND times.loaded_at <= issued_at AS was_issued
    FROM results JOIN surveillance_metadata_pivot AS sheet USING (sample_id) LEFT JOIN times USING (file_id)
), entries AS (
    UNPIVOT (SELECT * EXCLUDE (loaded_at), loaded_at <= issued_at AS was_issued FROM results
        UNION ALL BY NAME SELECT * FROM sheet_rows)
    ON COLUMNS(* EXCLUDE (cgs_number, sample_id, issued_at, was_issued)) INTO NAME column_name VALUE entry
)
SELECT cgs_number, sample_id, column_name, issued_at,
    string_agg(DISTINCT entry, ',' ORDER BY entry) FILTER (was_issued) AS issued_value,
    string_agg(DISTINCT entry, ',' ORDER BY entry) AS present_value
FROM entries WHERE issued_at IS NOT NULL GROUP BY ALL HAVING issued_value IS DISTINCT FROM present_value
