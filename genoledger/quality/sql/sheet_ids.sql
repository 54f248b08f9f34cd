-- The distinct ids of each of the two sample sheets.
SELECT * FROM (
    SELECT 'metadata_sheet' AS sheet, @sheet_id(sample_id) AS sheet_id FROM @lines(metadata_sheet)
    UNION SELECT 'assigned_sheet', @sheet_id(sample_id) FROM @lines(assigned_sheet))
WHERE sheet_id IS NOT NULL
