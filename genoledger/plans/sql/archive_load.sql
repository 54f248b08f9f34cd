WITH added AS (
    SELECT 'analysis' AS store_name, * FROM analysis_cells
    UNION ALL BY NAME SELECT 'metadata' AS store_name, * FROM metadata_cells
    UNION ALL BY NAME SELECT 'variants' AS store_name, * FROM variant_cells
)
SELECT * REPLACE ((SELECT coalesce(max(file_id), 0) + 1 FROM stored_cells) AS file_id) FROM added
UNION ALL BY NAME SELECT * EXCLUDE (cell_id) FROM stored_cells
