-- stored_cells := report_load_cells
SELECT * FROM surveillance_rows
