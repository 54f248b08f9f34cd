WITH numbered AS (
    SELECT row_number() OVER (ORDER BY run_id, grp, raw_id, folder, @record_order()) AS row_id, *
    FROM analysis_records
)
SELECT CAST(1 AS BIGINT) AS file_id, row_id, attr_id, attr_val
FROM numbered UNPIVOT INCLUDE NULLS (attr_val FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
JOIN record_attributes USING (column_name)
