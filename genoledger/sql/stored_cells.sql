-- The cells of the store's three tables.
SELECT * FROM archive_cells WHERE store_name IN ('analysis', 'metadata', 'variants')
