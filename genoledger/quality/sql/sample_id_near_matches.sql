WITH sequenced AS (
    SELECT DISTINCT @core_id(raw_id) AS sample_id FROM cleaning_metrics WHERE sample_id != ''
), unsequenced AS (
    SELECT * FROM sheet_ids WHERE sheet_id != '' AND sheet_id NOT IN (SELECT sample_id FROM sequenced)
), compared AS (
    SELECT *, CAST(levenshtein(upper(@sheet_id(sample_id)), upper(sheet_id)) AS INTEGER) AS distance
    FROM sequenced JOIN unsequenced ON abs(length(@sheet_id(sample_id)) - length(sheet_id)) <= 1
)
SELECT sheet, sample_id, sheet_id, distance
FROM compared ANTI JOIN (SELECT sheet, sheet_id AS sample_id FROM sheet_ids) USING (sheet, sample_id)
WHERE distance <= 1
