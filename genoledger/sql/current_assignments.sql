-- Each named sample's last line in the work list.
SELECT * REPLACE (@sheet_id(sample_id) AS sample_id)
FROM @lines(assigned_sheet) AS sheet
WHERE @sheet_id(sheet.sample_id) != ''
QUALIFY row_number() OVER (PARTITION BY @sheet_id(sheet.sample_id) ORDER BY line_no DESC) = 1
