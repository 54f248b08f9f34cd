SELECT * REPLACE ((SELECT coalesce(max(file_id), 0) + 1 FROM stored_cells) AS file_id) FROM report_load_cells
UNION ALL BY NAME SELECT * EXCLUDE (cell_id) FROM stored_cells WHERE store_name != 'metadata'
