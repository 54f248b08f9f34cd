WITH records AS (
    SELECT row_number() OVER (ORDER BY run_id, grp, raw_id, folder, indels, mut_nsyn, mut_syn, mutations, raw_reads,
        run_input, subclonal) AS row_id, @core_id(raw_id) AS sample_id, *
    FROM metric_records WHERE contains(raw_id, '_') AND run_id IN (SELECT run_id FROM study_sheet)
), sheet AS (
    SELECT row_number() OVER (ORDER BY run_id, line_no) - 1 AS row_id, @sheet_id(sample_id) AS "SAMPLE_ID",
        replicate_number AS "REPLICATE_NUMBER", rx_status AS "RX_STATUS", study_group AS "GROUP",
        animal_id AS "ANIMAL_ID", 'override.txt' AS "FileName", '20220601, 09:05:03' AS "TIMESTAMP"
    FROM @lines(study_sheet)
)
SELECT CAST(1 AS BIGINT) AS file_id, * FROM (
    SELECT 'analysis' AS store_name, row_id, attr_id, attr_val
    FROM records UNPIVOT INCLUDE NULLS (attr_val FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN record_attributes USING (column_name)
    UNION ALL BY NAME
    SELECT 'metadata' AS store_name, *
    FROM sheet UNPIVOT INCLUDE NULLS (attr_val FOR attr_id IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL BY NAME
    SELECT 'variants' AS store_name, rec_no, attr_id, attr_val,
        dense_rank() OVER (ORDER BY record) + dense_rank() OVER (ORDER BY record[1:2]) AS row_id
    FROM unnumbered_call_cells WHERE record[1] IN (SELECT run_id FROM study_sheet))
