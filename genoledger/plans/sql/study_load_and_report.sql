-- stored_cells := study_load
SELECT * FROM study_rows
