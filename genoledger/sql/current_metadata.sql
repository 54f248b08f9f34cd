-- Each sample's last line in the metadata sheet.
SELECT * REPLACE (@sheet_id(sample_id) AS sample_id), @date(sample_collection_date) AS collected
FROM @lines(metadata_sheet) AS sheet
WHERE sheet.sample_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @sheet_id(sheet.sample_id) ORDER BY line_no DESC) = 1
