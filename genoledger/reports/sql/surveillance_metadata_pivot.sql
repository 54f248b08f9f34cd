SELECT file_id, row_id, @value('SAMPLE_ID') AS sample_id, @value('TIMESTAMP') AS "timestamp",
    @value('Notes/Next steps') AS notes, @value('Reason For Sequencing') AS reason_for_sequencing,
    @value('Date Arrived') AS date_arrived, @value('Sequencing Date') AS sequencing_date,
    @value('CT value') AS ct_value, @value('Method') AS "method", @value('Type') AS sample_type,
    @value('Analysis Date') AS analysis_date, @value('Lab Personnel') AS lab_personnel, @value('Sequencer') AS machine,
    @value('DMIS_FACILITY_NAME') AS dmis_facility_name, @value('DMIS_ID') AS dmis_id,
    @value('Date collected') AS sample_collection_date, @value('INSTALLATION_NAME') AS military_installation,
    @value('STATE_CODE') AS state_code_if_conus, @value('Age') AS age, @value('Sex') AS sex,
    @value('Symptomatic') AS symptom_status, @value('Vaccine') AS vaccine_type,
    @value('VAX date 1') AS first_vaccination_date, @value('VAX date 2') AS second_vaccination_date
FROM stored_cells WHERE store_name = 'metadata' GROUP BY ALL
