SELECT *, 'PRELIMINARY_REPORT_20220601_' || cgs_number || '.csv' AS report_file FROM surveillance_rows
