WITH looked_up AS (
    SELECT *,
        sample_id IN (SELECT sheet_id FROM sheet_ids WHERE sheet = 'metadata_sheet') AS on_metadata,
        sample_id IN (SELECT sheet_id FROM sheet_ids WHERE sheet = 'assigned_sheet') AS on_assigned
    FROM measured_samples
)
SELECT *, EXISTS (
    SELECT 1 FROM sheet_ids
    WHERE sheet_id = @sheet_id(sample_id) AND NOT IF(sheet = 'metadata_sheet', on_metadata, on_assigned)
) AS cleaning_helps
FROM looked_up WHERE NOT on_metadata OR NOT on_assigned
