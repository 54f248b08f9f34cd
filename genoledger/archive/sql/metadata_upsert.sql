WITH target AS (
    SELECT * FROM placed_sheet_records
    QUALIFY row_number() OVER (PARTITION BY file_name, sample_id ORDER BY (stamp, file_id, row_id) DESC) = 1
), source AS (
    SELECT file_name, sample_id, max(row_id) AS row_id
    FROM (
        SELECT row_id, @value('FileName') AS file_name, @value('SAMPLE_ID') AS sample_id
        FROM metadata_cells GROUP BY ALL)
    WHERE sample_id IS NOT NULL GROUP BY ALL
), old_cells AS (
    SELECT file_name, sample_id, attr_id, attr_val FROM target JOIN sheet_content_cells USING (file_id, row_id)
), new_cells AS (
    SELECT file_name, sample_id, attr_id, attr_val FROM source JOIN metadata_cells USING (row_id)
    WHERE attr_id NOT IN ('FileName', 'SAMPLE_ID', 'TIMESTAMP')
), differing AS (
    SELECT DISTINCT file_name, sample_id, true AS differs
    FROM old_cells FULL JOIN new_cells USING (file_name, sample_id, attr_id)
    WHERE old_cells.attr_val IS DISTINCT FROM new_cells.attr_val
), actions AS (
    SELECT file_name, sample_id, stamp, CASE WHEN stamp IS NULL THEN 'inserted' WHEN source.row_id IS NULL THEN 'kept'
        WHEN differs THEN 'updated' ELSE 'unchanged' END AS action
    FROM target FULL JOIN source USING (file_name, sample_id) LEFT JOIN differing USING (file_name, sample_id)
)
SELECT old_cells.*, action, stamp AS changed_at
FROM old_cells JOIN actions USING (file_name, sample_id) WHERE action IN ('kept', 'unchanged')
UNION ALL
SELECT new_cells.*, action, '20220601, 09:05:03'
FROM new_cells JOIN actions USING (file_name, sample_id) WHERE action IN ('inserted', 'updated')
