SELECT * FROM surveillance_pairs WHERE cgs_number = 'CGS_000302'
