SELECT * FROM study_rows WHERE cgs_number = 'CGS_000302'
