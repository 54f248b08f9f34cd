-- The cells that a load for reporting adds.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY run_id, grp, raw_id, folder, @record_order(), fasta_path) AS row_id, *
    FROM analysis_with_fasta
)
SELECT 'analysis' AS store_name, 1 AS file_id, row_id, attr_id, attr_val
FROM numbered UNPIVOT INCLUDE NULLS (attr_val FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
JOIN record_attributes USING (column_name)
UNION ALL BY NAME SELECT 'metadata' AS store_name, * FROM metadata_cells
UNION ALL BY NAME SELECT 'variants' AS store_name, * FROM variant_cells
