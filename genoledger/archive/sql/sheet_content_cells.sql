-- The metadata cells that came from a sheet's own columns.
SELECT * FROM stored_cells WHERE store_name = 'metadata' AND attr_id NOT IN ('FileName', 'SAMPLE_ID', 'TIMESTAMP')
