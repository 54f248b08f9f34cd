WITH first_sheet AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_id, @sheet_id(sample_id) AS "SAMPLE_ID",
        dmis_facility_name AS "DMIS_FACILITY_NAME", dmis_id AS "DMIS_ID", sample_collection_date AS "Date collected",
        military_installation AS "INSTALLATION_NAME", state_code_if_conus AS "STATE_CODE", age AS "Age", sex AS "Sex",
        symptom_status AS "Symptomatic", vaccine_type AS "Vaccine", first_vaccination_date AS "VAX date 1",
        second_vaccination_date AS "VAX date 2", 'Metadata.csv' AS "FileName", '20220601, 09:05:03' AS "TIMESTAMP"
    FROM @lines(metadata_sheet)
), second_sheet AS (
    SELECT row_number() OVER (ORDER BY line_no) - 1 + (SELECT count(*) FROM metadata_sheet) AS row_id,
        @sheet_id(sample_id) AS "SAMPLE_ID", notes AS "Notes/Next steps",
        reason_for_sequencing AS "Reason For Sequencing", date_arrived AS "Date Arrived",
        sequencing_date AS "Sequencing Date", ct_value AS "CT value", prep_method AS "Method", sample_type AS "Type",
        analysis_date AS "Analysis Date", lab_personnel AS "Lab Personnel", machine AS "Sequencer",
        'Assigned_samples.csv' AS "FileName", '20220601, 09:05:03' AS "TIMESTAMP"
    FROM @lines(assigned_sheet)
)
SELECT CAST(1 AS BIGINT) AS file_id, * FROM (
    SELECT * FROM first_sheet UNPIVOT INCLUDE NULLS (attr_val FOR attr_id IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT * FROM second_sheet UNPIVOT INCLUDE NULLS (attr_val FOR attr_id IN (COLUMNS(* EXCLUDE (row_id)))))
