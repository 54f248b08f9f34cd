SELECT * FROM surveillance_rows WHERE cgs_number = 'CGS_000302'
