-- Each study sample's last sheet line in its run, with its distinct fixed and minor variants there.
WITH listed AS (
    SELECT * REPLACE (@sheet_id(sample_id) AS sample_id) FROM @lines(study_sheet) AS sheet
    WHERE @sheet_id(sheet.sample_id) != ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, @sheet_id(sheet.sample_id))
), called AS (
    SELECT run_id, sample_id,
        coalesce(list(DISTINCT variant) FILTER (consensus AND variant IS NOT NULL), []) AS fixed,
        coalesce(list(DISTINCT variant) FILTER (NOT consensus AND variant IS NOT NULL), []) AS minor
    FROM sample_variant_calls GROUP BY ALL
)
SELECT * FROM listed LEFT JOIN called USING (run_id, sample_id)
